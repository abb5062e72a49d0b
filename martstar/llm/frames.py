"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.session import shuffles_released, workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty. Pure ASCII text takes Spark's faster ``lower``."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a rerun.
    """
    path = workspace(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    with shuffles_released(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_filter(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A Bloom filter of ``2**bits`` bits (at most 30) with three bits for every 64-bit hash in ``column``.

    Its size doesn't grow with the rows, so it is safe to send to every task: a
    hash that lacks a bit is certainly not in ``df``, any other may be.
    """
    slots = F.array(*[F.shiftrightunsigned(F.shiftleft(column, 17 * i), 64 - bits) for i in range(3)])
    words = (df.select(F.explode(slots).alias("slot"))
             .select(F.shiftrightunsigned("slot", 6).alias("word"),
                     F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(2 ** bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether a filter of ``hash_filter`` has all its bits."""
    unused = np.uint64(65 - (len(table) * 64).bit_length())
    found = np.ones(len(hashes), bool)
    for i in range(3):
        slot = (hashes << np.uint64(17 * i)) >> unused
        found &= (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    return found
