"""The sales fact: clean lines with their four dimension keys, and what it drops.

A clean line enters the fact when it has a sale date and a SKU that is neither
NULL nor empty. Every such line matches exactly one member in each dimension,
because the dimensions are built from the same lines with the same match rule,
so the lookups never repeat or lose a line. The lookups are equi-joins on
projected match keys; a dimension is broadcast only when its member count,
known exactly from key numbering, is under a bound, and otherwise joined by
shuffle. Such joins come last, when lines are narrow, and lines with a frequent
spelling take no part in its key's partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import status as st
from martstar.functions.text import blank_if_null, is_present
from martstar.operators import dimensions as dm
from martstar.operators.dimensions import Dimension, line_match_columns

# most dimension members sent whole to every task in a join
BROADCAST_MAX_ROWS = 500_000

# most lines that a task of a shuffled lookup reads on average
LINES_PER_TASK = 500_000

FACT_COLUMNS = (
    "fact_id", "date_key", "product_key", "location_key", "channel_key", "order_id", "qty", "amount",
    "line_revenue", "is_cancelled", "is_returned", "is_successful", "order_state",
)

REJECTED_COLUMNS = ("sales_id", "reason", "order_id", "amount", "line_revenue")


def fact_line_filter():
    """A clean line that the fact keeps: a parsed date and a present SKU."""
    return F.col("sale_date").isNotNull() & is_present("sku")


def sized_broadcast(df: DataFrame, rows: int, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when its known row count is within the bound, else leave it to a shuffle join."""
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if rows <= limit else df


def lookup_key(lines: DataFrame, dim: Dimension) -> DataFrame:
    """Add ``dim``'s key to each line by an inner equi-join on the match keys.

    When the dimension carries its map of exact spellings, lines join it on
    the exact texts, so the per-line work is a binary hash lookup; otherwise
    lines join the members on collated match keys.
    """
    if dim.spellings is not None:
        return lookup_by_spelling(lines, dim)
    n = len(dim.spec.natural_key)
    names = [f"_m{i}" for i in range(n)]
    left = lines.select("*", *line_match_columns(dim.spec))
    right = sized_broadcast(dim.df.select(dim.key, *dim.match_columns()), dim.rows)
    return left.join(right, names, "inner").drop(*names)


def lookup_by_spelling(lines: DataFrame, dim: Dimension) -> DataFrame:
    """Add ``dim``'s key by joining the exact spellings the dimension was built from."""
    names = [f"_s{i}" for i in range(len(dim.spec.natural_key))]
    exact = [
        (blank_if_null(F.col(part)) if dim.spec.fold_null else F.col(part)).alias(name)
        for part, name in zip(dim.spec.natural_key, names)
    ]
    spelled = lines.select("*", *exact)
    if dim.spelling_rows <= BROADCAST_MAX_ROWS:
        return spelled.join(F.broadcast(dim.spellings), names, "inner").drop(*names)
    frequent = dim.frequent
    if frequent is None:
        often = spelled.groupBy(*names).agg(F.count(F.lit(1)).alias("_lines")).filter(F.col("_lines") >= dm.FREQUENT_LINES)
        frequent = dim.spellings.join(F.broadcast(often.drop("_lines")), names, "left_semi")
    return spread_join(spelled, lines.columns[0], dim.spellings, names, frequent, dim.lines).drop(*names)


def dealt(lines: DataFrame, columns: list[str], count: int) -> DataFrame:
    """``lines`` by ``columns`` over enough tasks for ``count`` lines; unchanged if the session's shuffle partitions hold them."""
    tasks = -(-count // LINES_PER_TASK)
    return lines.repartition(tasks, *columns) if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else lines


def _place(*columns: str) -> Column:
    """A small number that depends on the columns: unlike a whole hash it takes little room in a shuffle."""
    return F.pmod(F.xxhash64(*columns), F.lit(1024))


def spread_join(lines: DataFrame, line_id: str, known: DataFrame, names: list[str], frequent: DataFrame, count: int = 0) -> DataFrame:
    """Inner join of ``lines`` with a large table ``known`` that has one row per value of ``names``.

    ``frequent`` holds the few rows of ``known`` to which very many lines belong. Every task has them, and their
    lines are spread by ``line_id``, so that none of these values fills a single task. ``count`` is the number of lines,
    if known: beyond what the session's shuffle partitions hold, they are dealt over more.
    """
    values, place = [c for c in known.columns if c not in names], _place(*names)
    few = frequent.select(*names, F.struct(*values).alias("_frequent"))
    placed = lines.join(F.broadcast(few), names, "left").withColumn(
        "_place", F.when(F.col("_frequent").isNotNull(), _place(line_id)).otherwise(place))
    found = dealt(placed, [*names, "_place"], count).join(known.select(*names, place.alias("_place"), F.struct(*values).alias("_values")), [*names, "_place"], "left")
    return found.withColumn("_values", F.coalesce("_frequent", "_values")).filter(F.col("_values").isNotNull()).select(
        *lines.columns, "_values.*")


def fact_lines(clean: DataFrame, dims: Iterable[Dimension]) -> DataFrame:
    """Fact-bound clean lines with the keys of ``dims``; other clean columns kept."""
    lines = clean.filter(fact_line_filter())
    for dim in sorted(dims, key=lambda dim: max(dim.rows, dim.spelling_rows)):
        lines = lookup_key(lines, dim)
    return lines


def with_order_state(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_state", st.order_state("status", F.col("is_successful"), F.col("is_returned")))


def build_fact(clean: DataFrame, date: Dimension, product: Dimension, location: Dimension,
               channel: Dimension) -> DataFrame:
    """One fact row per fact-bound clean line; ``fact_id`` = ``sales_id``."""
    lines = fact_lines(with_order_state(clean), [date, product, location, channel])
    return lines.select(F.col("sales_id").alias("fact_id"), *FACT_COLUMNS[1:])


def rejected_lines(clean: DataFrame) -> DataFrame:
    """Clean lines the fact drops, with the reason: 'date', 'sku' or 'date_and_sku'."""
    no_date = F.col("sale_date").isNull()
    no_sku = ~is_present("sku")
    reason = (
        F.when(no_date & no_sku, F.lit("date_and_sku"))
        .when(no_date, F.lit("date"))
        .otherwise(F.lit("sku"))
    )
    return clean.filter(~fact_line_filter()).select("sales_id", reason.alias("reason"), "order_id", "amount",
                                                    "line_revenue")


def orphans(clean: DataFrame, dim: Dimension) -> DataFrame:
    """Clean lines with no member in ``dim`` by its match rule.

    With a spelling map, a line misses when its exact spelling maps to a key
    that is not in the dimension, or when its spelling is not in the map and
    it matches no member by collation either; only those unmapped lines (none
    after a build from the same lines) need the collated comparison. Without
    a map, every line is compared by collation.
    """
    if dim.spellings is None:
        return _collated_orphans(clean, dim)
    names = [f"_s{i}" for i in range(len(dim.spec.natural_key))]
    exact = [
        (blank_if_null(F.col(part)) if dim.spec.fold_null else F.col(part)).alias(name)
        for part, name in zip(dim.spec.natural_key, names)
    ]
    mapped = clean.select("*", *exact).join(sized_broadcast(dim.spellings, dim.spelling_rows), names, "left")
    keys = sized_broadcast(dim.df.select(dim.key), dim.rows)
    lost = mapped.filter(F.col(dim.key).isNotNull()).join(keys, dim.key, "left_anti")
    unknown = _collated_orphans(mapped.filter(F.col(dim.key).isNull()).drop(dim.key), dim)
    return lost.drop(dim.key, *names).unionByName(unknown.drop(*names))


def _collated_orphans(clean: DataFrame, dim: Dimension) -> DataFrame:
    n = len(dim.spec.natural_key)
    names = [f"_m{i}" for i in range(n)]
    left = clean.select("*", *line_match_columns(dim.spec))
    right = sized_broadcast(dim.df.select(*dim.match_columns()), dim.rows)
    return left.join(right, names, "left_anti").drop(*names)
