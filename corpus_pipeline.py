"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Null texts count as empty. Of rows that repeat an id and a text, one is left after exact deduplication. Tables
without rows pass through all stages and give no sequences.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.llm import decontamination, exact_dedup, jobs, near_dedup, packing, quality
from martstar.llm.frames import stored
from martstar.session import workspace


def _id() -> Column:
    """A document's id, or a negative number made from its text if it has none."""
    return F.coalesce("doc_id", -1 - F.shiftrightunsigned(F.xxhash64("text"), 2))


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the documents of which ``judge``'s result (doc_id, kept) keeps no row.

    Documents without an id are judged like all others, by an id made from their text.
    """
    judged = judge(docs.withColumn("doc_id", _id())).groupBy(F.col("doc_id").alias("_dropped")).agg(F.max("kept").alias("_kept"))
    return docs.join(judged.filter("not _kept"), _id() == F.col("_dropped"), "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier and their source's record speak against; without labels, none."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_classifier(docs, labels, "doc_id", "text", jobs.GOOD)
    return _kept(docs, lambda known: quality.score(known, model, F.col("source"), F.col("lang")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the newest of equal documents, and one row of each."""
    index = exact_dedup.open_index(spark, workspace(spark, "llm", f"digest-index-{uuid.uuid4().hex}"))
    kept = _kept(docs, lambda known: exact_dedup.deduplicate(known, index))
    # few rows repeat an id, so only those are compared with their texts
    repeated = kept.groupBy(_id().alias("_repeated")).count().filter("count > 1")
    same = _id() == F.col("_repeated")
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _kept(docs, near_dedup.near_duplicates)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _kept(docs, lambda known: decontamination.find_passages(known, items).select("doc_id", F.lit(False).alias("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, with its token ids."""
    return packing.pack(docs, jobs.tokenizer_json(), jobs.END_ID, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near dedup", keep_one_of_similar_texts),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
