"""The batch pipeline: extract, transform and load, each a full refresh.

* extract stages the three exports as text tables;
* transform profiles the staged sales, then writes the typed clean lines;
* load builds the four dimensions and the fact from the stored clean lines,
  checks every key constraint before replacing anything, then writes all star
  tables in one commit and runs the orphan checks.

Each phase reads only what the previous phase stored, so any phase can run
alone, and a rerun (also after a stop) leaves identical tables, because keys
and contents are deterministic and tables are replaced atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.operators import checks, profile, wholesale
from martstar.operators.clean import (clean_international, clean_sales, coerced_values, is_header_line, repaired_sales,
                                      repaired_values, trimmed)
from martstar.operators.dimensions import DIMENSIONS, Dimension, build_dim_customer, product_disagreements
from martstar.operators.frames import one_row, stack
from martstar.operators.incremental import merge_exports
from martstar.plans.star import Star
from martstar.session import source_tag, workspace
from martstar.sources import staging
from martstar.sources.layouts import INTERNATIONAL, PRODUCTS, SALES
from martstar.sources.tables import declared_tables
from martstar.sources.warehouse import Warehouse

STAGING_TABLES = ("raw_sales", "raw_international_sales", "raw_product_master")
STAR_TABLES = ("dim_date", "dim_product", "dim_location", "dim_channel", "fact_sales")
WAREHOUSE_TABLES = STAGING_TABLES + ("sales_clean",) + STAR_TABLES
PHASES = ("extract", "transform", "load")


class ConstraintViolation(RuntimeError):
    """A key constraint of the star does not hold; nothing was replaced."""


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse kept for the exports landed in ``folder``, below the shared folder."""
    return Warehouse(spark, workspace(spark, "warehouse", source_tag(folder)))


def as_checks(row: DataFrame) -> DataFrame:
    """A one-row frame of bigint figures as (check_name, value) rows."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in row.columns)
    return row.selectExpr(f"stack({len(row.columns)}, {pairs}) as (check_name, value)")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


# Extract ----------------------------------------------------------------


def set_up(wh: Warehouse) -> None:
    """Declare the nine tables, typed and empty, where they are missing, and make them readable by name."""
    missing = {name: wh.spark.createDataFrame([], schema) for name, schema in declared_tables().items()
               if not wh.exists(name)}
    if missing:
        wh.replace(missing)
    wh.register()


def staged_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {layout.table: staging.stage_export(spark, folder, layout) for layout in (SALES, INTERNATIONAL, PRODUCTS)}


def extract(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Stage all three exports in one commit; row counts of the staged tables."""
    wh.create_namespace()
    wh.replace(staged_exports(spark, folder))
    wh.register()
    return staged_counts(wh)


def staged_counts(wh: Warehouse) -> DataFrame:
    return stack([
        _count(wh.table(name), "row_count").select(F.lit(name).alias("table_name"), "row_count")
        for name in STAGING_TABLES
    ])


def staged_preview(wh: Warehouse) -> DataFrame:
    return profile.staging_preview(wh.table("raw_sales"), wh.table("raw_international_sales"),
                                   wh.table("raw_product_master"))


# Transform --------------------------------------------------------------


def transform(wh: Warehouse) -> DataFrame:
    """Profile the stored staged sales, write sales_clean, and return the twelve check figures."""
    staged = wh.table("raw_sales")
    master = wh.table("raw_product_master")
    figures = one_row(profile.duplicate_profile(staged), profile.missing_values(staged),
                      profile.master_coverage(staged, master))
    wh.replace({"sales_profile": figures, "coerced_values": coerced_values(staged)})
    wh.replace({"sales_clean": clean_sales(staged)})
    wh.register()
    clean = wh.table("sales_clean")
    after = clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
        F.count_if(F.col("sale_date").isNull()).cast("bigint").alias("unparsed_dates"),
        F.count_if(F.col("is_cancelled") == 1).cast("bigint").alias("cancelled_lines"),
        F.count_if(F.col("is_cancelled") == 0).cast("bigint").alias("other_lines"),
    )
    return as_checks(wh.table("sales_profile")).unionByName(as_checks(after))


# Load -------------------------------------------------------------------


def built_star(wh: Warehouse) -> Star:
    return Star(wh.table("raw_sales"), wh.table("raw_product_master"), clean=wh.table("sales_clean"))


def require_unique_keys(star: Star) -> None:
    """Raise when a dimension or fact key of ``star`` is duplicated or NULL."""
    dims = [star.dim_date, star.dim_product, star.dim_location, star.dim_channel]
    found = checks.unique_violations(dims, star.fact).limit(20).collect()
    if found:
        raise ConstraintViolation(f"key constraints violated, nothing replaced: {found}")


def unique_keys_written(written: dict[str, DataFrame]) -> None:
    """Key check over the written versions of the star tables, run before they become current."""
    from martstar.operators.dimensions import CHANNEL, DATE, LOCATION, PRODUCT, Dimension

    dims = [Dimension(spec, written[spec.name], 0) for spec in (DATE, PRODUCT, LOCATION, CHANNEL)]
    found = checks.unique_violations(dims, written["fact_sales"]).limit(20).collect()
    if found:
        raise ConstraintViolation(f"key constraints violated, nothing replaced: {found}")


def star_tables(star: Star) -> dict[str, DataFrame]:
    """The star's tables, with the spelling maps of the text dimensions stored beside them."""
    tables = {
        "dim_date": star.dim_date.df, "dim_product": star.dim_product.df, "dim_location": star.dim_location.df,
        "dim_channel": star.dim_channel.df, "fact_sales": star.fact, "rejected_lines": star.rejected,
        "product_disagreements": product_disagreements(star.clean, star.staged_products),
    }
    for name in ("product", "location", "channel"):
        dim = star.dimension(name)
        if dim.spellings is not None:
            tables[f"{dim.spec.name}_spellings"] = dim.spellings
    return tables


def load(wh: Warehouse) -> DataFrame:
    """Build the star from stored clean lines, check keys, write it in one commit, return the eleven checks."""
    star = built_star(wh)
    wh.replace(star_tables(star), validate=unique_keys_written)
    wh.register()
    return load_checks(wh)


def stored_star(wh: Warehouse) -> Star:
    """The star as stored: reports over it read the stored fact and dimensions, not the exports."""
    from martstar.operators.dimensions import CHANNEL, DATE, LOCATION, PRODUCT, Dimension

    international = wh.table("raw_international_sales") if wh.exists("raw_international_sales") else None
    star = Star(wh.table("raw_sales"), wh.table("raw_product_master"), international,
                clean=wh.table("sales_clean"), stored_fact=wh.table("fact_sales"))
    for name, spec in (("date", DATE), ("product", PRODUCT), ("location", LOCATION), ("channel", CHANNEL)):
        dim = Dimension(spec, wh.table(spec.name), wh.row_count(spec.name))
        if wh.exists(f"{spec.name}_spellings"):
            dim.spellings = wh.table(f"{spec.name}_spellings")
            dim.spelling_rows = wh.row_count(f"{spec.name}_spellings")
        star.__dict__[f"dim_{name}"] = dim
    star.__dict__["rejected"] = wh.table("rejected_lines")
    return star


def load_checks(wh: Warehouse) -> DataFrame:
    star = stored_star(wh)
    counts = stack([
        _count(wh.table(n), "value").select(F.lit(f"{n}_rows").alias("check_name"), "value")
        for n in ("sales_clean",) + STAR_TABLES
    ])
    enriched = as_checks(star.dim_product.df.agg(F.count("design_no").cast("bigint").alias("enriched_products")))
    dims = {n: star.dimension(n) for n in ("date", "product", "location", "channel")}
    mismatches = checks.dimension_mismatches(star.clean, dims).select(
        F.concat(F.col("dimension"), F.lit("_mismatches")).alias("check_name"), F.col("mismatched_lines").alias("value"))
    return counts.unionByName(enriched).unionByName(mismatches)


# Whole runs -------------------------------------------------------------


def run(spark: SparkSession, folder: str, phase: str = "all") -> Warehouse:
    """Run one phase or all of them, in order, against the warehouse kept for ``folder``."""
    if phase not in PHASES + ("all",):
        raise ValueError(f"phase must be one of {PHASES + ('all',)}, not {phase!r}")
    wh = warehouse_for(spark, folder)
    if phase in ("extract", "all"):
        extract(spark, folder, wh)
    if phase in ("transform", "all"):
        transform(wh)
    if phase in ("load", "all"):
        load(wh)
    return wh


def handoffs(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Row reconciliation of the stored tables against the exports."""
    export = staging.read_export(spark, staging.export_path(folder, SALES), SALES)
    return checks.reconcile_handoffs(export, wh.table("raw_sales"), wh.table("sales_clean"), wh.table("fact_sales"))


def revenue_handoffs(wh: Warehouse) -> DataFrame:
    """Money reconciliation of the stored clean lines, fact and rejected lines."""
    return checks.reconcile_revenue(wh.table("sales_clean"), wh.table("fact_sales"), wh.table("rejected_lines"))


def full_refresh(spark: SparkSession, folder: str, phase: str = "all") -> DataFrame:
    """Run the pipeline (all phases by default) and return the row reconciliation."""
    return handoffs(spark, folder, run(spark, folder, phase))


def warehouse_row_counts(wh: Warehouse) -> DataFrame:
    return stack([
        _count(wh.table(n), "row_count").select(F.lit(n).alias("table_name"), "row_count") for n in WAREHOUSE_TABLES
    ])


def load_all(wh: Warehouse, staged: dict[str, DataFrame]) -> None:
    """Load staged rows as a full refresh."""
    wh.replace(staged)
    transform(wh)
    load(wh)


def load_blocks(wh: Warehouse, staged: dict[str, DataFrame], cutoffs: dict[str, int]) -> None:
    """Load the staged rows below each export's ``raw_id`` cutoff as a full refresh, then merge the others."""
    load_all(wh, {name: rows.filter(F.col("raw_id") < cutoffs[name]) for name, rows in staged.items()})
    merge_exports(wh, {name: rows.filter(F.col("raw_id") >= cutoffs[name]) for name, rows in staged.items()})
    wh.register()


def filled_values(wh: Warehouse) -> DataFrame:
    """Rows and non-NULL values of each of the nine tables, as users read them by name."""
    return stack([
        wh.spark.table(f"{wh.database}.{name}").agg(
            F.count(F.lit(1)).alias("row_count"),
            sum((F.count(c) for c in schema.names), F.lit(0).cast("bigint")).alias("filled_values"),
        ).select(F.lit(name).alias("table_name"), "row_count", "filled_values")
        for name, schema in declared_tables().items()
    ])


def data_dictionary(wh: Warehouse) -> DataFrame:
    """Every declared column with its type and its filled and distinct values, one scan per table.

    Each table's values are counted per column and value first, so that a common
    value is combined before the shuffle. A table without rows has zeros.
    """
    columns, counted = [], []
    for name, schema in declared_tables().items():
        columns += [(name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, 1)]
        values = F.array(*[F.col(f"`{c}`").cast("string") for c in schema.names])
        per_value = wh.spark.table(f"{wh.database}.{name}").select(F.posexplode(values).alias("position", "value")).groupBy(
            "position", "value").agg(F.count(F.lit(1)).alias("n"))
        counted.append(per_value.groupBy((F.col("position") + 1).alias("position")).agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled_values"),
            F.count("value").alias("distinct_values")).withColumn("table_name", F.lit(name)))
    declared = wh.spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string")
    figures = ("row_count", "filled_values", "distinct_values")
    return declared.join(stack(counted), ["table_name", "position"], "left").select(
        *declared.columns, *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in figures])


# Single-table builds ----------------------------------------------------


def build_table(spark: SparkSession, folder: str, tables: dict[str, DataFrame], result: str,
                validate=None) -> DataFrame:
    wh = warehouse_for(spark, folder)
    wh.replace(tables, validate=validate)
    return wh.table(result)


def international_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    staged = staging.stage_international(spark, folder)
    headers = staged.agg(F.count_if(is_header_line()).cast("bigint").alias("header_lines"))
    return {"international_clean": clean_international(staged), "international_header_lines": headers}


def build_wholesale(wh: Warehouse, star: Star) -> DataFrame:
    """Replace the wholesale fact, its customer dimension and the shared dimensions it refers to; returns the fact.

    Nothing is replaced if a key has no dimension row or the written fact lost or gained lines. Lines without a
    date or product member are counted in ``wholesale_gaps``.
    """
    lines = wholesale.repaired_lines(star.staged_international)
    customer = build_dim_customer(lines)
    dims = [star.dim_date, star.dim_product, customer]

    def validate(written: dict[str, DataFrame]) -> None:
        fact = written["fact_wholesale"]
        for dim in dims:
            lost = fact.filter(F.col(dim.key).isNotNull()).join(written[dim.spec.name], dim.key, "left_anti")
            if lost.limit(1).count():
                raise ConstraintViolation(f"wholesale lines refer to missing members of {dim.spec.name}, nothing replaced")
        counts = fact.count(), fact.filter(F.col("customer_key").isNotNull()).count(), lines.count()
        if len(set(counts)) > 1:
            raise ConstraintViolation(f"lines, lines with a customer and exported lines differ, nothing replaced: {counts}")

    fact = wholesale.build_fact_wholesale(lines, *dims)
    wh.replace({**{dim.spec.name: dim.df for dim in dims}, "fact_wholesale": fact}, validate=validate)
    wh.replace({"wholesale_gaps": wholesale.gaps(wh.table("fact_wholesale"))})
    return wh.table("fact_wholesale")


def build_star(wh: Warehouse, exports: Star) -> DataFrame:
    """Clean the exports once, then build, check and store the dimensions and the fact in one commit; returns the fact.

    Dimensions, fact and reports all read the stored clean lines, so the wide text export is scanned once.
    """
    wh.replace({"sales_clean": exports.clean})
    star = Star(exports.staged_sales, exports.staged_products, clean=wh.table("sales_clean"))
    wh.replace(star_tables(star), validate=unique_keys_written)
    return wh.table("fact_sales")


def build_repaired_star(wh: Warehouse, exports: Star) -> DataFrame:
    """Store a second star, built from repaired lines, in tables led by ``repaired_``; returns its fact.

    ``repaired_values`` lists every date and amount that was repaired, ``repaired_rejected_lines`` the lines that
    still don't enter the fact. The star must keep its keys, or nothing is replaced.
    """
    mark = "repaired_"
    wh.replace({f"{mark}sales_clean": repaired_sales(exports.staged_sales), f"{mark}values": repaired_values(exports.staged_sales)})
    star = Star(exports.staged_sales, trimmed(exports.staged_products), clean=wh.table(f"{mark}sales_clean"))

    def validate(written: dict[str, DataFrame]) -> None:
        tables = {name.removeprefix(mark): rows for name, rows in written.items()}
        unique_keys_written(tables)
        dims = [Dimension(spec, tables[spec.name], tables[spec.name].count()) for spec in DIMENSIONS.values()]
        found = checks.foreign_key_violations(tables["fact_sales"], dims).limit(20).collect()
        if found:
            raise ConstraintViolation(f"repaired fact lines refer to missing members, nothing replaced: {found}")

    wh.replace({mark + name: rows for name, rows in star_tables(star).items()}, validate=validate)
    return wh.table(f"{mark}fact_sales")


def staged_width_violations(spark: SparkSession, folder: str) -> DataFrame:
    return stack([
        checks.width_violations(staging.stage_export(spark, folder, layout), layout)
        for layout in (SALES, INTERNATIONAL, PRODUCTS)
    ])

