"""Surrogate keys: dense numbers 1..N in a given order, computed in parallel.

A global ``row_number()`` would pull every row into one task. Instead rows are
range-partitioned on the order columns and sorted within each partition; the
result is checkpointed so that the sampled range boundaries cannot change
between the two passes. Each row then gets its position inside its partition,
and each partition an offset equal to the number of rows in all partitions
before it. Only the per-partition counts, one row per partition, are combined
in a single place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.session import shared_folder

_POSITION_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows_counted(
    df: DataFrame, order_by: Sequence[str], key: str, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``key`` = 1..N following ``order_by`` (which must identify rows); also return N."""
    shared_folder(df.sparkSession)
    order = list(order_by)
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    ranged = ranged.checkpoint(eager=True)
    tagged = ranged.withColumn("_row_tag", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_row_tag"), _POSITION_BITS).alias("_part"),
        F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    # one row per partition: small enough to fold into offsets on the driver
    counts = sorted((r["_part"], r["_rows"]) for r in tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows")).collect())
    offsets, total = [], 0
    for part, rows in counts:
        offsets.append((part, total))
        total += rows
    offset_df = df.sparkSession.createDataFrame(offsets, "_part bigint, _offset bigint")
    keyed = tagged.join(F.broadcast(offset_df), "_part").withColumn(
        key, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return keyed.drop("_row_tag", "_part", "_pos", "_offset"), total


def number_rows(df: DataFrame, order_by: Sequence[str], key: str, partitions: int | None = None) -> DataFrame:
    """Add ``key`` = 1..N following ``order_by``; see ``number_rows_counted``."""
    return number_rows_counted(df, order_by, key, partitions)[0]


def keys_after(df: DataFrame, order_by: Sequence[str], key: str, start: int) -> DataFrame:
    """Number rows ``start + 1 ..`` in order, for members added to an existing dimension."""
    numbered = number_rows(df, order_by, key)
    return numbered.withColumn(key, (F.col(key) + F.lit(int(start))).cast("bigint"))
