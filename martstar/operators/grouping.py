"""Grouping fact lines by dimension attributes.

Reports group fact lines by attributes of their dimension members, with the
text match rule (case and accents ignored) and each group spelled as on its
lowest ``fact_id`` line. Collated grouping is sort-based in Spark, so it is
applied only to dimension-sized data: each member key is mapped to a group id
(the lowest member key of its group) and the fact-sized aggregation runs on
those bigint ids with hash aggregation and map-side partial results. The
spelling is looked up afterwards from the member that holds the group's
lowest ``fact_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.functions.text import match_key
from martstar.operators.dimensions import Dimension
from martstar.operators.facts import dealt, sized_broadcast
from martstar.operators.keys import number_rows


@dataclass(frozen=True)
class Grouping:
    """Group by ``attributes`` of the dimension called ``dimension``."""

    dimension: str
    attributes: tuple[str, ...]

    @property
    def gid(self) -> str:
        return f"_gid_{self.dimension}"

    @property
    def spelled_key(self) -> str:
        return f"_sk_{self.dimension}"


def by(dimension: str, *attributes: str) -> Grouping:
    return Grouping(dimension, tuple(attributes))


def _comparable(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    return match_key(name) if isinstance(dtype, T.StringType) else F.col(name)


def group_ids(dim: Dimension, attributes: Sequence[str], gid: str) -> DataFrame:
    """Member key -> id of its attribute group (lowest member key in the group)."""
    spellings = dim.df.groupBy(*attributes).agg(F.min(dim.key).alias("_low"))
    # only distinct spellings meet in a window, which keeps NULL attributes together as one group
    keys = [_comparable(spellings, a) for a in attributes]
    ids = spellings.select(*[F.col(a).alias(f"_{a}") for a in attributes], F.min("_low").over(Window.partitionBy(*keys)).alias(gid))
    same = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in attributes])
    return dim.df.select(dim.key, *attributes).join(ids, same).select(dim.key, gid)


def with_group_ids(lines: DataFrame, dims: dict[str, Dimension], groupings: Sequence[Grouping]) -> DataFrame:
    """Add the group id column of each grouping, where it is missing, to fact lines carrying the member keys."""
    for g in groupings:
        if g.gid in lines.columns:
            continue
        dim = dims[g.dimension]
        lines = lines.join(sized_broadcast(group_ids(dim, g.attributes, g.gid), dim.rows), dim.key)
    return lines


def grouped_report(lines: DataFrame, dims: dict[str, Dimension], groupings: Sequence[Grouping],
                   measures: Sequence[Column], counted: str | None = None) -> DataFrame:
    """Aggregate ``measures`` over fact lines per attribute group, spelled from the lowest fact_id line.

    ``lines`` must carry ``fact_id`` and the key of every grouped dimension.
    ``counted`` names the column whose distinct values a measure counts: very
    many lines are dealt by it over more tasks, each of which holds its values.
    Output: the grouped attributes, then the measures.
    """
    tagged = with_group_ids(lines, dims, groupings)
    if counted:
        tagged = dealt(tagged, [*(g.gid for g in groupings), counted], max(dims[g.dimension].lines for g in groupings))
    spelled = [F.min_by(dims[g.dimension].key, "fact_id").alias(g.spelled_key) for g in groupings]
    result = tagged.groupBy(*[g.gid for g in groupings]).agg(*measures, *spelled)
    helpers = {g.gid for g in groupings} | {g.spelled_key for g in groupings}
    names = [m for m in result.columns if m not in helpers]
    out_cols: list[str] = []
    for g in groupings:
        dim = dims[g.dimension]
        spelling = dim.df.select(F.col(dim.key).alias(g.spelled_key), *g.attributes)
        result = result.join(sized_broadcast(spelling, dim.rows), g.spelled_key)
        out_cols += list(g.attributes)
    return result.select(*out_cols, *names)


def rate_pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(F.lit(100.0) * p.cast("double"), w.cast("double"))


def money_sum(c: str | Column, name: str) -> Column:
    """Sum of a money column, NULLs skipped, 0.00 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias(name)


def distinct_orders(name: str = "orders") -> Column:
    return F.count_distinct("order_id").cast("bigint").alias(name)


def dense_rank_desc(df: DataFrame, value: str, tie: Sequence[str], rank: str) -> DataFrame:
    """rank = 1 + number of rows with a strictly greater ``value``, computed without a global window.

    Rows are numbered in descending order of ``value`` (ties by ``tie``) by the
    parallel key numbering; the rank of a value is its lowest row number.
    """
    sortable = df.select("*", (-F.col(value)).alias("_neg"))
    numbered = number_rows(sortable, ["_neg", *tie], "_row")
    firsts = numbered.groupBy("_neg").agg(F.min("_row").alias(rank))
    return numbered.join(firsts, "_neg").drop("_neg", "_row").withColumn(rank, F.col(rank).cast("int"))
