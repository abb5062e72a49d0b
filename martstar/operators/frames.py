"""Small combinators over DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into a single row.

    The frames are stacked with their columns padded by typed NULLs and folded
    by one global aggregate, so no join is needed.
    """
    fields = [f for frame in frames for f in frame.schema.fields]
    padded = []
    for frame in frames:
        own = set(frame.columns)
        padded.append(frame.select(*[
            F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in fields
        ]))
    stacked = reduce(DataFrame.unionByName, padded)
    return stacked.agg(*[F.max(f.name).cast(f.dataType).alias(f.name) for f in fields])


def exact_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct exact values of a column, for a comparison by the match rule afterwards.

    Two ``distinct`` in a row are planned as the last one alone, which would sort every row by its collated text;
    the filter on the count keeps the first.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 0").select(column)


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union frames with the same columns, matched by name."""
    return reduce(DataFrame.unionByName, frames)
