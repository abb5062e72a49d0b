"""Landed files: when each line arrived, and taking the lines of a faulty file out of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions.text import blank_if_null, is_present
from martstar.operators import dimensions as dm
from martstar.operators.checks import foreign_key_violations
from martstar.operators.facts import fact_line_filter, sized_broadcast
from martstar.operators.frames import stack
from martstar.sources.warehouse import Warehouse

#: Width of the id ranges by which lines meet the files that hold them.
FILE_BLOCK = 4096
#: Texts of a dimension that come from its member's first line, beside the natural key.
LINE_TEXTS = {dm.PRODUCT.name: ("style", "category", "size")}
#: The id of a line in every table that holds lines.
LINE_IDS = {"raw_sales": "raw_id", "sales_clean": "sales_id", "fact_sales": "fact_id", "rejected_lines": "sales_id"}


def with_arrival(lines: DataFrame, landings: DataFrame, line_id: str) -> DataFrame:
    """``lines`` with ``landed_at``: when the first file that holds a line arrived; NULL if no file or time is known.

    Lines are told apart by ``line_id``. Pass only the columns needed, as lines are shuffled once.
    """
    files = landings.filter(F.col("landed_at").isNotNull()).select("first_raw_id", "last_raw_id", "landed_at", F.explode(F.sequence(
        F.floor(F.col("first_raw_id") / FILE_BLOCK), F.floor(F.col("last_raw_id") / FILE_BLOCK))).alias("_block"))
    held = (F.floor(F.col(line_id) / FILE_BLOCK) == F.col("_block")) & F.col(line_id).between(F.col("first_raw_id"), F.col("last_raw_id"))
    return lines.join(files, held, "left").groupBy(*lines.columns).agg(F.min("landed_at").alias("landed_at"))


def _members(wh: Warehouse, lines: DataFrame, spec: dm.DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """The stored members of a dimension to which ``lines`` belong, and the spellings that occur in them.

    Members have ``first_sales_id``, ``fact_lines`` and, in ``_line``, the texts of their first line. Lines are
    reduced to one row per spelling before they meet the dimension.
    """
    names = [f"_s{i}" for i in range(len(spec.natural_key))]
    parts = [F.col(dm.SOURCE_COLUMN.get(part, part)) for part in spec.natural_key]
    if not spec.fold_null:
        lines = lines.filter(is_present("sku") if spec.collated else parts[0].isNotNull())
    texts = LINE_TEXTS.get(spec.name, ())
    variants = lines.groupBy(*[(blank_if_null(p) if spec.fold_null else p).alias(n) for p, n in zip(parts, names)], *texts).agg(
        F.min("sales_id").alias("sales_id"), F.count_if(fact_line_filter()).alias("_facts"))
    exact = variants.groupBy(*names).agg(F.min("sales_id").alias("_first"), F.sum("_facts").alias("_facts"),
                                         F.min_by(F.struct("sales_id", *texts), "sales_id").alias("_texts")).checkpoint()
    if spec.collated:
        known = sized_broadcast(wh.table(f"{spec.name}_spellings"), wh.row_count(f"{spec.name}_spellings"))
    else:
        known = sized_broadcast(wh.table(spec.name).select(F.col(spec.natural_key[0]).alias("_s0"), spec.key), wh.row_count(spec.name))
    members = exact.join(known, names).groupBy(spec.key).agg(
        F.min("_first").alias("first_sales_id"), F.sum("_facts").alias("fact_lines"),
        F.min_by(F.struct(*names, "_texts"), "_first").alias("_line"))
    return members.checkpoint(), exact.select(names)


def withdraw_lines(wh: Warehouse, first: int | None, last: int | None) -> DataFrame:
    """Take the lines from id ``first`` to ``last`` out of the stored sales tables and the star, in one commit.

    A dimension member stays, with its key, while another line belongs to it, and is spelled as on the first of
    those. Returns the remaining members: ``table_name``, ``member_key``, ``first_sales_id`` and ``fact_lines``.
    Ids that aren't stored, and ids of None, change nothing.
    """
    gone = {name: F.col(line_id).between(first, last) for name, line_id in LINE_IDS.items()}
    left = wh.table("sales_clean").filter(~F.coalesce(gone["sales_clean"], F.lit(False)))
    remaining, replaced = [], {}
    for spec in dm.DIMENSIONS.values():
        members, spellings = _members(wh, left, spec)
        remaining.append(members.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("member_key"), "first_sales_id", "fact_lines"))
        texts = {part: F.col(f"_line._s{i}") for i, part in enumerate(spec.natural_key)} | {
            text: F.col(f"_line._texts.{text}") for text in LINE_TEXTS.get(spec.name, ())}
        dim = wh.table(spec.name)
        replaced[spec.name] = dim.join(members, spec.key).select(*[texts.get(c, F.col(c)).alias(c) for c in dim.columns])
        if spec.collated:
            replaced[f"{spec.name}_spellings"] = wh.table(f"{spec.name}_spellings").join(spellings, spellings.columns, "left_semi")

    def validate(written: dict[str, DataFrame]) -> None:
        dims = [dm.Dimension(spec, written[spec.name], written[spec.name].count()) for spec in dm.DIMENSIONS.values()]
        lost = foreign_key_violations(written.get("fact_sales", wh.table("fact_sales")), dims).limit(20).collect()
        if lost:
            raise ValueError(f"fact lines would lose their dimension members, nothing withdrawn: {lost}")

    if first is not None and not wh.table("raw_sales").filter(gone["raw_sales"]).isEmpty():
        wh.commit(replaced, {}, validate, deleted=gone)
    return stack(remaining)
