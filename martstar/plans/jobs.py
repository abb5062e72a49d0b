"""Runnable jobs: each takes a session and the folder of landed exports.

The report jobs derive the star from the exports on the fly; the build and
phase jobs also store their tables in the warehouse kept for that folder
(``plans.pipeline``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.operators import checks, dashboard, landings, neighbours, profile, resends, wholesale
from martstar.operators.clean import coerced_values
from martstar.operators.clean import repaired_dates as repaired_dates_of
from martstar.operators.dimensions import product_disagreements as product_disagreements_of
from martstar.operators.incremental import merge_block
from martstar.plans import cancellations, pipeline, reports, revisions
from martstar.plans.star import Star
from martstar.session import source_tag, workspace
from martstar.sources import staging
from martstar.sources.layouts import SALES
from martstar.sources.warehouse import Warehouse


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_exports(spark, folder)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_revenue(_star(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_order_value(_star(spark, folder))


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate(_star(spark, folder))


def order_state_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_state_distribution(_star(spark, folder))


def cancellation_by_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_by_fulfilment(_star(spark, folder))


def revenue_by_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_fulfilment(_star(spark, folder))


def b2b_vs_consumer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.b2b_vs_consumer(_star(spark, folder))


def cancellation_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_by_state(_star(spark, folder))


def revenue_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_share_by_state(_star(spark, folder))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.return_rate_by_category(_star(spark, folder))


def cancellation_by_category_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_by_category_size(_star(spark, folder))


def cancellation_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_drivers(_star(spark, folder))


def sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_performance(_star(spark, folder))


def cancellation_lift_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_lift_by_attribute(_star(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_trend(_star(spark, folder))


def sales_rollup_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_rollup_by_calendar(_star(spark, folder))


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_running_total(_star(spark, folder))


def top_skus_by_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_skus_by_net_revenue(_star(spark, folder))


def unmatched_skus(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_skus(_star(spark, folder))


def units_vs_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_vs_stock(_star(spark, folder))


def enriched_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.enriched_products(_star(spark, folder))


def top_cities_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cities_per_state(_star(spark, folder))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_summary(_star(spark, folder))


def partially_cancelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partially_cancelled_orders(_star(spark, folder))


def category_pair_co_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_pair_co_orders(_star(spark, folder))


def _landings(spark: SparkSession, folder: str) -> DataFrame:
    """The landed sales files: landing_id, first_raw_id, last_raw_id and landed_at."""
    return spark.read.parquet(f"{folder}/sales_landings.parquet")


# Staging ----------------------------------------------------------------


def stage_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Land the domestic sales export as the staged text table raw_sales."""
    return pipeline.build_table(spark, folder, {"raw_sales": staging.stage_sales(spark, folder)}, "raw_sales")


def stage_international_export(spark: SparkSession, folder: str) -> DataFrame:
    """Land the wholesale export: month label dropped, sku before style."""
    tables = {"raw_international_sales": staging.stage_international(spark, folder)}
    return pipeline.build_table(spark, folder, tables, "raw_international_sales")


def stage_product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Land the product master without its colour field; repeated SKUs kept."""
    tables = {"raw_product_master": staging.stage_products(spark, folder)}
    return pipeline.build_table(spark, folder, tables, "raw_product_master")


def staging_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.staging_preview(staging.stage_sales(spark, folder), staging.stage_international(spark, folder),
                                   staging.stage_products(spark, folder))


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.staged_width_violations(spark, folder)


# Phases -----------------------------------------------------------------


def extract_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all three exports as a full refresh; staged row counts."""
    wh = pipeline.warehouse_for(spark, folder)
    counts = pipeline.extract(spark, folder, wh)
    pipeline.staged_preview(wh).collect()
    return counts


def transform_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and clean the staged sales (staging it first if it was never staged)."""
    wh = pipeline.warehouse_for(spark, folder)
    if not all(wh.exists(t) for t in pipeline.STAGING_TABLES):
        pipeline.extract(spark, folder, wh)
    return pipeline.transform(wh)


def load_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check the star from stored clean lines (running earlier phases if never run)."""
    wh = pipeline.warehouse_for(spark, folder)
    if not all(wh.exists(t) for t in pipeline.STAGING_TABLES):
        pipeline.extract(spark, folder, wh)
    if not wh.exists("sales_clean"):
        pipeline.transform(wh)
    return pipeline.load(wh)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.full_refresh(spark, folder)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.warehouse_row_counts(pipeline.run(spark, folder))


def reconcile_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.full_refresh(spark, folder)


# Cleaning and profiling -------------------------------------------------


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Type every staged sales line; stores sales_clean and the coerced-value counts."""
    star = _star(spark, folder)
    tables = {"sales_clean": star.clean, "coerced_values": coerced_values(star.staged_sales)}
    return pipeline.build_table(spark, folder, tables, "sales_clean")


def coerced_values_report(spark: SparkSession, folder: str) -> DataFrame:
    return coerced_values(staging.stage_sales(spark, folder))


def date_parse_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.date_parse_preview(staging.stage_sales(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.status_distribution(staging.stage_sales(spark, folder))


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_profile(staging.stage_sales(spark, folder))


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_values(staging.stage_sales(spark, folder))


def distinct_skus(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_skus(staging.stage_sales(spark, folder))


def master_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.master_coverage(staging.stage_sales(spark, folder), staging.stage_products(spark, folder))


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.unparsed_dates(_star(spark, folder).clean)


def cancelled_split(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cancelled_split(_star(spark, folder).clean)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_categories(_star(spark, folder).clean)


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profile.exact_duplicate_lines(staging.stage_sales(spark, folder))


def location_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profile.location_spelling_variants(_star(spark, folder).clean)


def product_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """SKU members whose sales lines or master rows disagree on their attributes."""
    star = _star(spark, folder)
    return product_disagreements_of(star.clean, star.staged_products)


def product_master_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.product_master_conflicts(staging.stage_products(spark, folder))


# Star builds and checks -------------------------------------------------


def _build_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    star = _star(spark, folder)
    dim = star.dimension(name)
    found = checks.dimension_key_violations(dim).limit(20).collect()
    if found:
        raise pipeline.ConstraintViolation(f"{dim.spec.name} keys violated, nothing replaced: {found}")
    tables = {dim.spec.name: dim.df}
    if name == "product":
        tables["product_disagreements"] = product_disagreements_of(star.clean, star.staged_products)
    return pipeline.build_table(spark, folder, tables, dim.spec.name)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _build_dimension(spark, folder, "date")


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _build_dimension(spark, folder, "product")


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return _build_dimension(spark, folder, "location")


def build_dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    return _build_dimension(spark, folder, "channel")


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and store the four dimensions and the fact in one commit."""
    return pipeline.build_star(pipeline.warehouse_for(spark, folder), _star(spark, folder))


def repaired_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store a star from repaired sales lines beside the other one; returns its fact."""
    return pipeline.build_repaired_star(pipeline.warehouse_for(spark, folder), _star(spark, folder))


def _all_dims(star: Star) -> dict:
    return {n: star.dimension(n) for n in ("date", "product", "location", "channel")}


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return checks.unique_violations(list(_all_dims(star).values()), star.fact)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    dims = list(_all_dims(star).values())
    # the keys are looked up once, not again for every dimension
    return checks.foreign_key_violations(star.fact.select("fact_id", *[dim.key for dim in dims]).checkpoint(), dims)


def dimension_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return checks.dimension_mismatches(star.clean, _all_dims(star))


def rejected_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).rejected


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.revenue_handoffs(pipeline.run(spark, folder))


# International wholesale ------------------------------------------------


def clean_international_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Type the staged wholesale lines; stores them with the count of header lines dropped."""
    return pipeline.build_table(spark, folder, pipeline.international_tables(spark, folder), "international_clean")


def international_revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.international_revenue_by_customer(_star(spark, folder))


def combined_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.combined_monthly_revenue(_star(spark, folder))


def shifted_international_rows(spark: SparkSession, folder: str) -> DataFrame:
    return wholesale.shifted_rows(staging.stage_international(spark, folder))


def build_fact_wholesale(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wholesale fact with its dimensions, and how many lines have no date or product member."""
    return pipeline.build_wholesale(pipeline.warehouse_for(spark, folder), _star(spark, folder))


# Reasons of cancellation, lines sent again ------------------------------


def fulfilment_effect(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.fulfilment_effect(_star(spark, folder))


def cancellation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellation_alerts(_star(spark, folder))


def promotion_performance(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.promotion_performance(_star(spark, folder))


def restated_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.restated_headlines(_star(spark, folder))


def sales_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.sales_as_reported(_star(spark, folder), _landings(spark, folder))


def cancellation_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellation_hotspots(_star(spark, folder))


def repaired_dates(spark: SparkSession, folder: str) -> DataFrame:
    return repaired_dates_of(staging.stage_sales(spark, folder), staging.stage_international(spark, folder))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.late_orders(_star(spark, folder).clean)


def repeated_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    return resends.repeated_status_lines(staging.stage_sales(spark, folder))


# Approximate answers, samples, families ---------------------------------


def approx_distinct_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_orders_by_state(_star(spark, folder))


def approx_distinct_skus_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_skus_by_month(_star(spark, folder))


def approx_heavy_hitter_skus(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_heavy_hitter_skus(_star(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_order_value_quantiles(_star(spark, folder))


def sampled_line_audit(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return reports.sampled_line_audit(_star(spark, folder), seed)


def product_reference_components(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_reference_components(_star(spark, folder))


# Models -----------------------------------------------------------------


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_risk_model(_star(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_segments(_star(spark, folder))


def daily_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_units_forecast(_star(spark, folder))


# Incremental loads ------------------------------------------------------


def _cutoff(rows: DataFrame) -> int:
    """The 80th percentile of ``raw_id``, or 0 without rows."""
    return int((rows.approxQuantile("raw_id", [0.8], 0.001) or [0])[0])


def incremental_star_merge(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Build the star from lines below ``cutoff`` (default: the 80th percentile of raw_id), then merge the rest."""
    star = _star(spark, folder)
    cutoff = _cutoff(star.staged_sales) if cutoff is None else cutoff
    wh = Warehouse(spark, workspace(spark, "incremental", source_tag(folder), f"cut-{cutoff}"))
    early = Star(star.staged_sales.filter(F.col("raw_id") < cutoff), star.staged_products)
    wh.replace(pipeline.star_tables(early), validate=pipeline.unique_keys_written)
    merge_block(wh, star.clean.filter(F.col("sales_id") >= cutoff), star.staged_products)
    return wh.table("fact_sales")


def maintained_dashboard(spark: SparkSession, folder: str, cutoffs: Sequence[int] | None = None) -> DataFrame:
    """The monthly board from daily aggregates that grow with each block of sales lines.

    ``cutoffs`` are the first ``raw_id`` of every block but the first (default: the median and the 80th percentile).
    """
    star = _star(spark, folder)
    cutoffs = star.staged_sales.approxQuantile("raw_id", [0.5, 0.8], 0.001) if cutoffs is None else cutoffs
    wh = Warehouse(spark, workspace(spark, "dashboard", source_tag(folder), uuid.uuid4().hex))
    for low, high in zip([None, *cutoffs], [*cutoffs, None]):
        block = star.clean if low is None else star.clean.filter(F.col("sales_id") >= int(low))
        dashboard.merge_block(wh, block if high is None else block.filter(F.col("sales_id") < int(high)), star.staged_products)
    return dashboard.board(wh)


def incremental_refresh(spark: SparkSession, folder: str, cutoffs: dict[str, int] | None = None) -> DataFrame:
    """Load the exports in two blocks, the second one merged into all nine tables; their rows and filled values.

    ``cutoffs`` gives the first ``raw_id`` of the second block per staging table (default: the 80th percentile).
    """
    staged = pipeline.staged_exports(spark, folder)
    cutoffs = cutoffs or {name: _cutoff(rows) for name, rows in staged.items()}
    wh = Warehouse(spark, workspace(spark, "refresh", source_tag(folder)))
    pipeline.load_blocks(wh, staged, cutoffs)
    return pipeline.filled_values(wh)


def withdraw_landing(spark: SparkSession, folder: str, landing_id: int | None = None) -> DataFrame:
    """Load the warehouse, then take one landed file out of it (default: the one that arrived first); the members left."""
    files = _landings(spark, folder)
    if landing_id is not None:
        files = files.filter(F.col("landing_id") == landing_id)
    file = files.orderBy(F.asc_nulls_last("landed_at"), "landing_id").first()
    wh = Warehouse(spark, workspace(spark, "withdrawal", source_tag(folder)))
    pipeline.load_all(wh, pipeline.staged_exports(spark, folder))
    return landings.withdraw_lines(wh, *((file.first_raw_id, file.last_raw_id) if file else (None, None)))


def warehouse_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the warehouse's tables, load them, and return its data dictionary."""
    pipeline.set_up(pipeline.warehouse_for(spark, folder))
    return pipeline.data_dictionary(pipeline.run(spark, folder))
