"""The corpus pipeline on odd rows, which the tests make up: no ids, repeated rows, no texts, no labels, no rows."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from martstar.llm.frames import stored
from martstar.operators.components import connected_components

DOCS = "doc_id long, text string, source string, lang string"
ROWS = [(1, "A b c"), (1, "A b c"), (2, "a b c"), (None, "a B c"), (None, "only"), (None, "only"), (3, None), (4, ""), (5, "same id"), (5, "other text")]


def tables(spark, folder, rows):
    """A folder of tables without labels and with one benchmark item."""
    docs = spark.createDataFrame([(*row, "web", None) for row in rows], DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "which word comes after all the others")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_rows_without_ids_and_repeated_rows_are_judged_like_others(spark, scratch):
    docs = tables(spark, scratch, ROWS)
    assert corpus_pipeline.keep_good_documents(spark, docs, scratch).count() == len(ROWS)
    left = corpus_pipeline.keep_one_of_equal_texts(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "only"), (2, "a b c"), (4, ""), (5, "other text"), (5, "same id")]


def test_a_corpus_without_rows_gives_no_sequences(spark, scratch):
    tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_stored_results_leave_no_shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffle_files():
        return {file for disk in disks for file in Path(disk).rglob("shuffle_*")}

    before = shuffle_files()
    result = stored(spark.range(1000).groupBy((F.col("id") % 100).alias("part")).count(), "counts")
    links = connected_components(result.select(F.col("part").alias("a"), (F.col("part") + 1).alias("b")))
    assert not shuffle_files() - before
    assert links.count() == 101 and result.count() == 100
