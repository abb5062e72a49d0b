"""Withdrawn files, reports as they were drawn up, and repaired amounts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_rows import staged_master, staged_sales
from martstar.functions.parse import plain_amount, to_money
from martstar.operators.landings import LINE_IDS, withdraw_lines
from martstar.plans import pipeline
from martstar.plans.revisions import sales_as_reported
from martstar.plans.star import Star
from martstar.sources.layouts import INTERNATIONAL
from martstar.sources.warehouse import Warehouse

LANDINGS = "landing_id int, first_raw_id long, last_raw_id long, landed_at timestamp_ntz"


def test_a_withdrawn_file_leaves_no_trace_and_other_members_stay(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    pipeline.load_all(wh, {"raw_sales": staged_sales(spark), "raw_product_master": staged_master(spark),
                           "raw_international_sales": spark.createDataFrame([], INTERNATIONAL.staged_schema())})
    names = [name for name in wh.current() if name.startswith("dim_")] + list(LINE_IDS)
    contents = lambda: {name: {tuple(r) for r in wh.table(name).collect()} for name in names}
    before = contents()
    left = {tuple(r) for r in withdraw_lines(wh, 3, 4).collect()}
    after = contents()
    for name, line_id in LINE_IDS.items():
        assert after[name] == {r for r in before[name] if r[0] not in (3, 4)}, name
    assert after["dim_date"] == before["dim_date"] and after["dim_channel"] == before["dim_channel"]
    assert {r for r in after["dim_location"] ^ before["dim_location"]} == {(2, "Mahé", "Maharashtra", "IN"), (2, "MAHE", "Maharashtra", "IN")}
    assert ("dim_location", 2, 5, 1) in left and ("dim_product", 2, 5, 3) in left
    assert len({sum(r[3] for r in left if r[0] == name) for name in ("dim_date", "dim_product", "dim_location", "dim_channel")}) == 1
    assert {tuple(r) for r in withdraw_lines(wh, 3, 4).collect()} == left == {tuple(r) for r in withdraw_lines(wh, None, None).collect()}
    assert contents() == after


def test_only_loads_with_deleted_rows_are_written_anew(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append({"a": spark.range(3)})
    first = set(wh.current()["a"])
    wh.append({"a": spark.range(10, 13)})
    before = wh.table("a")
    wh.commit({}, {}, deleted={"a": F.col("id") == 11})
    assert first < set(wh.current()["a"]) and len(wh.current()["a"]) == 2
    assert sorted(r.id for r in wh.table("a").collect()) == [0, 1, 2, 10, 12] and before.count() == 6


def test_reports_tell_what_was_known_when_they_were_drawn_up(spark):
    line = ("01-05-24", "Shipped", "Merchant", "K1", "1", "10.00", "Pune")
    star = Star(staged_sales(spark, [(1, "A", *line), (2, "A", line[0], "Cancelled", *line[2:]), (3, "B", *line), (4, None, *line), (5, None, *line)]),
                staged_master(spark))
    files = [(1, 1, 1, dt.datetime(2024, 1, 31, 23)), (2, 2, 2, dt.datetime(2024, 2, 1)), (3, 4, 5, dt.datetime(2024, 4, 2)),
             (4, 1, 2, dt.datetime(2024, 5, 1)), (5, 3, 3, None)]
    got = [tuple(r) for r in sales_as_reported(star, spark.createDataFrame(files, LANDINGS)).orderBy("report_month").collect()]
    assert got == [(dt.date(2024, 1, 1), 2024, 1, 2, 2, Decimal(20), 0.0, None),
                   (dt.date(2024, 2, 1), 2024, 1, 2, 2, Decimal(10), 50.0, Decimal(-10)),
                   (dt.date(2024, 4, 1), 2024, 1, 4, 2, Decimal(30), 25.0, Decimal(20))]
    assert sales_as_reported(star, spark.createDataFrame([], LANDINGS)).count() == 0


@pytest.mark.parametrize("text, value", [
    ("1,299.00", "1299.00"), ("1,29,900", "129900.00"), ("₹499", "499.00"), ("₹1,299.005", "1299.01"), ("12,34", "12.00"), ("1299,000", "1299.00"),
    ("1,299.", "1.00"), ("₹ 5", "0.00"), ("12abc", "12.00"), ("", "0.00"), (None, None), ("99,99,99,99,99,999", None)])
def test_amounts_with_separators_count_in_full(spark, text, value):
    found = spark.createDataFrame([(text,)], "t string").select(to_money(plain_amount("t"))).first()[0]
    assert found == (None if value is None else Decimal(value))
