"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by the SHA-256 of the normalised text,
one row per distinct text ever registered. A new batch is first reduced to its
distinct digests, which removes hot texts before any shuffle of groups. Those
that the index lacks are found by a sort-merge anti-join and appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.llm.frames import lower_ascii, stored

#: Buckets of a new index. All writers of one index must use the same number.
BUCKETS = 64


def open_index(spark: SparkSession, location: str, buckets: int = BUCKETS) -> str:
    """Create or reopen the index stored at ``location`` and return its table name in this session."""
    table = f"text_digests_{uuid.uuid4().hex}"
    quoted = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    return table


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text",
                buckets: int = BUCKETS) -> DataFrame:
    """Register the texts of ``docs`` in ``index`` and tell which rows stay.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    A text that the index already holds keeps its registered document; of new
    equal texts the row with the largest id stays. Registering a batch twice
    gives the same answer, so a job may be repeated after a failure.

    Returns one row per row of ``docs``: the id, ``keep_id``, ``group_size``
    (rows of this batch with that text), ``kept`` and ``text_sha256``. Rows that
    share an id and a text are all kept, as nothing tells them apart; a row
    without an id is kept only if no row with the same text has one. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                              F.unhex(F.sha2(lower_ascii(F.col(text_col)), 256)).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("group_size"))
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    (new.select("digest", F.col("newest").alias("keep_id")).repartition(buckets, "digest")
     .write.insertInto(index))
    spark.catalog.refreshTable(index)
    answers = groups.join(spark.table(index).hint("merge"), "digest").drop("newest")
    return rows.join(answers, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
