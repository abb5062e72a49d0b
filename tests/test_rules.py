"""Cleaning, status, dimension and fact rules on a small export built by the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_rows import EDGE_MASTER, staged_master, staged_sales
from martstar.functions.parse import parse_sale_date, to_money, to_quantity
from martstar.operators import checks, profile
from martstar.operators.clean import clean_sales
from martstar.plans import reports
from martstar.plans.star import Star


@pytest.fixture(scope="module")
def star(spark):
    return Star(staged_sales(spark), staged_master(spark))


def test_profile_figures(star):
    dup = profile.duplicate_profile(star.staged_sales).first()
    assert (dup.total_rows, dup.unique_order_lines, dup.duplicate_rows) == (14, 12, 2)
    miss = profile.missing_values(star.staged_sales).first()
    assert (miss.missing_amounts, miss.missing_dates, miss.missing_skus) == (2, 0, 2)
    cov = profile.master_coverage(star.staged_sales, star.staged_products).first()
    assert (cov.distinct_skus, cov.skus_in_master) == (4, 2)


def test_clean_values(star):
    rows = {r.sales_id: r for r in star.clean.collect()}
    assert len(rows) == 14
    assert rows[3].sale_date == dt.date(2022, 5, 1) and rows[3].amount == Decimal("200.51") and rows[3].qty == 2
    assert rows[4].amount == Decimal("0.00") and rows[4].line_revenue == Decimal("0.00")
    assert rows[8].sale_date == dt.date(2069, 12, 31) and rows[8].qty == 2
    assert rows[9].sale_date == dt.date(1970, 1, 1) and rows[9].amount == Decimal("12.00")
    assert rows[11].qty is None and rows[11].amount is None and rows[11].line_revenue is None
    assert (rows[11].is_cancelled, rows[11].is_returned, rows[11].is_successful) == (0, 0, 0)
    assert rows[12].sale_date is None
    assert sum(r.is_cancelled for r in rows.values()) == 5
    assert sum(r.is_returned for r in rows.values()) == 2
    assert sum(r.is_successful for r in rows.values()) == 6
    assert rows[6].is_cancelled == 1 and rows[6].is_returned == 1


def test_number_and_date_rules(spark):
    texts = [("1",), (" 1",), ("1.0",), ("one",), ("",), (None,), ("+7",), ("-3x",), ("99999999999",)]
    df = spark.createDataFrame(texts, "t string").select("t", to_quantity("t").alias("q"))
    got = {r.t: r.q for r in df.collect()}
    assert got == {"1": 1, " 1": 1, "1.0": 1, "one": 0, "": 0, None: None, "+7": 7, "-3x": -3, "99999999999": None}
    money = [("1,299.00",), ("12abc",), ("₹499",), ("N/A",), ("-0.005",), (".5",), ("12345678901.2",)]
    df = spark.createDataFrame(money, "t string").select("t", to_money("t").alias("m"))
    got = {r.t: r.m for r in df.collect()}
    assert got == {"1,299.00": Decimal("1.00"), "12abc": Decimal("12.00"), "₹499": Decimal("0.00"),
                   "N/A": Decimal("0.00"), "-0.005": Decimal("-0.01"), ".5": Decimal("0.50"), "12345678901.2": None}
    dates = [("02-29-23",), ("02-29-24",), ("2023-01-05",), ("1/5/23",), ("1-5-23",), ("01-05-2023",), ("00-10-23",)]
    df = spark.createDataFrame(dates, "t string").select("t", parse_sale_date("t").alias("d"))
    got = {r.t: r.d for r in df.collect()}
    assert got == {"02-29-23": None, "02-29-24": dt.date(2024, 2, 29), "2023-01-05": None, "1/5/23": None,
                   "1-5-23": dt.date(2023, 1, 5), "01-05-2023": None, "00-10-23": None}


def test_dimensions(star):
    assert star.dim_date.rows == 5
    assert star.dim_product.rows == 3
    assert star.dim_location.rows == 4
    assert star.dim_channel.rows == 2
    products = {r.sku: r for r in star.dim_product.df.collect()}
    assert set(products) == {"K1", "K2", "K3"}
    assert products["K2"].design_no == "" and products["K3"].design_no is None
    assert reports.enriched_products(star).first()[0] == 2
    keys = [r.location_key for r in star.dim_location.df.orderBy("location_key").collect()]
    assert keys == [1, 2, 3, 4]
    cities = {r.location_key: r.ship_city for r in star.dim_location.df.collect()}
    assert cities == {1: "Pune", 2: "Mahé", 3: "", 4: "Pune "}


def test_fact_and_rejects(star):
    fact = star.fact
    assert fact.count() == 11
    totals = reports.total_revenue(star).first()
    assert (totals.lines, totals.orders) == (11, 10)
    assert totals.gross_revenue == Decimal("682.51") and totals.net_revenue == Decimal("442.51")
    states = {r.order_state: r.line_count for r in reports.order_state_distribution(star).collect()}
    assert states == {"Delivered": 3, "Other": 3, "Cancelled": 2, "Returned": 2, "Pending": 1}
    ordered = [r.order_state for r in reports.order_state_distribution(star).collect()]
    assert ordered == ["Delivered", "Other", "Cancelled", "Returned", "Pending"]
    reasons = {r.sales_id: r.reason for r in star.rejected.collect()}
    assert reasons == {12: "date", 13: "sku", 14: "sku"}


def test_cancellation_by_fulfilment(star):
    got = {r.fulfilment: (r.cancelled_lines, r.lines) for r in reports.cancellation_by_fulfilment(star).collect()}
    assert got == {"Merchant": (3, 5), "Platform": (2, 6)}
    overall = reports.cancellation_rate(star).first()
    assert (overall.cancelled_lines, overall.lines) == (5, 11)


def test_mismatch_checks_fire_on_damaged_dimensions(star):
    dims = {n: star.dimension(n) for n in ("date", "product", "location", "channel")}
    counts = {r.dimension: r.mismatched_lines for r in checks.dimension_mismatches(star.clean, dims).collect()}
    assert counts == {"date": 1, "product": 2, "location": 0, "channel": 0}
    from martstar.operators.dimensions import Dimension

    damaged = {n: d for n, d in dims.items()}
    loc = dims["location"]
    damaged["location"] = Dimension(loc.spec, loc.df.filter(F.col("location_key") != 1), loc.rows - 1)
    chan = dims["channel"]
    damaged["channel"] = Dimension(chan.spec, chan.df.filter(F.col("channel_key") != 1), chan.rows - 1)
    counts = {r.dimension: r.mismatched_lines for r in checks.dimension_mismatches(star.clean, damaged).collect()}
    assert counts["location"] == 9 and counts["channel"] > 0
    fk = checks.foreign_key_violations(star.fact, list(damaged.values()))
    assert fk.filter(F.col("dimension") == "location").count() == 6
    assert checks.foreign_key_violations(star.fact, list(dims.values())).count() == 0


def test_unique_violations(star, spark):
    from martstar.operators.dimensions import Dimension

    dims = [star.dim_date, star.dim_product, star.dim_location, star.dim_channel]
    assert checks.unique_violations(dims, star.fact).count() == 0
    prod = star.dim_product
    doubled = Dimension(prod.spec, prod.df.unionByName(prod.df.filter(F.col("sku") == "K1")
                                                        .withColumn("sku", F.lit("k1"))), prod.rows + 1)
    found = {(r.key_name, r.key_value) for r in checks.unique_violations([doubled], star.fact).collect()}
    assert ("product_key", "1") in found and ("sku", "K1") in found


def test_conflicting_master_rows_are_reported_and_lowest_row_wins(spark):
    master = staged_master(spark, EDGE_MASTER + [("K1", "D1", "6")])
    conflicts = profile.product_master_conflicts(master).collect()
    assert [(r.sku, r.first_raw_id, r.master_rows, r.variants) for r in conflicts] == [("K1", 1, 3, 2)]
    star = Star(staged_sales(spark), master)
    k1 = star.dim_product.df.filter(F.col("sku") == "K1").first()
    assert k1.stock == "5" and star.dim_product.rows == 3


def test_clean_is_one_row_per_staged_row_and_rerun_is_identical(spark):
    staged = staged_sales(spark)
    first = sorted(clean_sales(staged).collect())
    second = sorted(clean_sales(staged.repartition(5)).collect())
    assert first == second and len(first) == 14


def test_null_and_empty_locations_are_one_member(star):
    members = star.dim_location.df.filter(F.col("ship_city") == "").count()
    assert members == 1
    lines = star.fact.join(star.dim_location.df.filter(F.col("ship_city") == ""), "location_key").count()
    assert lines == 2


def test_metrics_by_any_attributes(star):
    from martstar.operators.grouping import by

    by_city = {r.ship_city: (r.lines, r.cancelled_lines) for r in
               reports.cancellation(star, [by("location", "ship_city")]).collect()}
    assert by_city == {"Pune": (6, 1), "Mahé": (2, 2), "": (2, 2), "Pune ": (1, 0)}
    total = reports.revenue(star).first()
    assert total.lines == 11 and total.net_revenue == Decimal("442.51")
    per_state = reports.order_value(star, [by("channel", "fulfilment")]).collect()
    assert {r.fulfilment: r.orders for r in per_state} == {"Merchant": 5, "Platform": 5}
    board = reports.cancellation_drivers(star, [by("date", "year_num")])
    assert {r.year_num: r.lines for r in board.collect()} == {2022: 9, 2069: 1, 1970: 1}


def test_product_conflicts_can_be_an_error(spark):
    from martstar.operators.dimensions import ProductConflict, build_dim_product

    master = staged_master(spark, EDGE_MASTER + [("K1", "D1", "6")])
    clean = clean_sales(staged_sales(spark))
    with pytest.raises(ProductConflict):
        build_dim_product(clean, master, on_conflict="error")
    assert build_dim_product(clean, staged_master(spark), on_conflict="error").rows == 3


def test_mismatch_check_with_spelling_maps_counts_removed_members(star):
    from martstar.operators.dimensions import Dimension

    loc = star.dim_location
    assert loc.spellings is not None
    damaged = Dimension(loc.spec, loc.df.filter(F.col("location_key") != 1), loc.rows - 1, loc.spellings,
                        loc.spelling_rows)
    dims = {n: star.dimension(n) for n in ("date", "product", "channel")} | {"location": damaged}
    counts = {r.dimension: r.mismatched_lines for r in checks.dimension_mismatches(star.clean, dims).collect()}
    assert counts["location"] == 9
    partial_map = Dimension(loc.spec, loc.df, loc.rows, loc.spellings.filter(F.col("_s0") != "PUNE"),
                            loc.spelling_rows)
    dims["location"] = partial_map
    counts = {r.dimension: r.mismatched_lines for r in checks.dimension_mismatches(star.clean, dims).collect()}
    assert counts["location"] == 0
