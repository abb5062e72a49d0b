"""Landing exports into text staging tables.

Two inputs are supported: export tables already landed as Parquet (one file or
folder per export, every field text) and the original CSV files. Either way the
staged table keeps every row and every value unchanged, binds fields by
position, discards the fields the layout marks as dropped, and puts the columns
in staging order. Schemas are always declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.operators.keys import number_rows
from martstar.sources.layouts import INTERNATIONAL, PRODUCTS, SALES, Layout

MALFORMED = "_malformed_record"
# text markers that the CSV dialect reads as NULL
NULL_MARKERS = ("\\N", "NULL")


def read_export(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Scan a landed export with its declared all-text schema."""
    return spark.read.schema(layout.export_schema()).parquet(path)


def stage(export: DataFrame, layout: Layout) -> DataFrame:
    """Staged rows of a landed export: values unchanged, staging column order."""
    return export.select(*layout.staged_columns)


def export_path(folder: str, layout: Layout) -> str:
    return f"{folder.rstrip('/')}/{layout.table}.parquet"


def stage_export(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read and stage one export from a folder of landed exports."""
    return stage(read_export(spark, export_path(folder, layout), layout), layout)


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stage_export(spark, folder, SALES)


def stage_international(spark: SparkSession, folder: str) -> DataFrame:
    return stage_export(spark, folder, INTERNATIONAL)


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return stage_export(spark, folder, PRODUCTS)


def read_csv_export(spark: SparkSession, path: str, layout: Layout, multi_line: bool = False) -> DataFrame:
    """Read an export CSV: UTF-8, comma separated, optional double quotes, one header row.

    Doubled quotes escape a quote. Empty fields are empty strings and the
    markers ``\\N`` and ``NULL`` are NULL. Rows with too few or too many fields
    are kept and flagged in ``_malformed_record``. ``multi_line`` allows quoted
    line breaks, at the price of reading each file in one task.
    """
    schema = layout.csv_schema().add(MALFORMED, "string")
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    # The file position orders rows within the export across splits.
    ordered = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    fields = [n for n in layout.csv_schema().fieldNames()]
    text_cols = [
        F.when(F.col(n).isNull(), F.lit("")).when(F.col(n).isin(*NULL_MARKERS), F.lit(None)).otherwise(F.col(n)).alias(n)
        for n in fields[1:]
    ]
    typed = ordered.select(
        "_file", "_block", "_seq",
        F.col(fields[0]).try_cast("int").alias(layout.position_column),
        *text_cols,
        F.col(MALFORMED).isNotNull().alias("malformed"),
    )
    return typed


def stage_csv(spark: SparkSession, path: str, layout: Layout, multi_line: bool = False, keep_flag: bool = False) -> DataFrame:
    """Stage an export CSV: ``raw_id`` 1..N in file order, staging columns, values as read."""
    typed = read_csv_export(spark, path, layout, multi_line)
    numbered = number_rows(typed, ["_file", "_block", "_seq"], "raw_id")
    cols = list(layout.staged_columns) + (["malformed"] if keep_flag else [])
    return numbered.select(*cols)
