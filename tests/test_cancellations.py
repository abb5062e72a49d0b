"""Neighbours in a global order, lines sent again, wholesale facts and cancellation analyses on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from fixture_rows import CONSTANTS, staged_master
from martstar.operators import neighbours, resends, wholesale
from martstar.operators.clean import repaired_dates
from martstar.plans import cancellations, pipeline
from martstar.plans.star import Star
from martstar.sources.layouts import INTERNATIONAL, SALES
from martstar.sources.warehouse import Warehouse


def sales(spark, lines):
    """Staged lines, made up for the test, from dicts of the fields that matter."""
    base = dict(CONSTANTS, order_id="A", date_text="01-01-24", status="Shipped", fulfilment="Merchant", sku="K1-R-M", qty="1",
                amount="10.00", ship_city="Pune")
    rows = [(i + 1, i, *[(base | line)[c] for c in SALES.text_columns]) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SALES.staged_schema())


def star_of(spark, lines, wholesale_rows=()):
    foreign = spark.createDataFrame([(i + 1, i, *r) for i, r in enumerate(wholesale_rows)], INTERNATIONAL.staged_schema())
    return Star(sales(spark, lines), staged_master(spark), foreign)


@pytest.mark.parametrize("block_rows", [1, 7, 50, 1000])
def test_late_orders_for_any_block_size(spark, block_rows):
    pick, day = random.Random(4), dt.date(2024, 1, 1)
    dates = [day + dt.timedelta(i // 9 - (pick.randint(3, 400) if pick.random() < 0.1 else 0)) for i in range(230)]
    rows = [(10 * i, f"o{i}", d) for i, d in enumerate(dates)]
    rows += [(10 * i + 5, f"o{i - 3}", day) for i in range(3, 200, 7)]  # repeats don't move an order
    clean = spark.createDataFrame(rows + [(1, None, day), (2, "", day), (3, "x", None)], "sales_id long, order_id string, sale_date date")
    want = set()
    for i, own in enumerate(dates):
        near = sorted(dates[max(0, i - 10):i] + dates[i + 1:i + 11])
        gap = (near[(len(near) - 1) // 2] - own).days
        if 3 <= gap <= 365:
            want.add((f"o{i}", 10 * i, own, near[(len(near) - 1) // 2], gap))
    assert want and {tuple(r) for r in neighbours.late_orders(clean, block_rows=block_rows).collect()} == want


def test_a_single_order_has_no_neighbours(spark):
    clean = spark.createDataFrame([(1, "o", dt.date(2024, 1, 1))], "sales_id long, order_id string, sale_date date")
    assert neighbours.late_orders(clean).count() == 0 and neighbours.late_orders(clean.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_status_changes_of_order_lines(spark, block_rows):
    lines = [{"status": "Shipped"}, {"status": "SHIPPED"}, {"status": "Cancelled"}, {"status": "Cancelled"}, {"status": "Shipped"},
             {"order_id": "B", "status": None}, {"order_id": "B", "status": ""}, {"order_id": "B", "status": " "},
             {"order_id": "", "status": "a"}, {"order_id": "", "status": "b"}, {"order_id": None, "status": "c"},
             {"order_id": "C", "sku": None, "status": "a"}, {"order_id": "C", "sku": "", "status": "b"},
             {"order_id": "D", "size": "ab", "style": "c", "status": "a"}, {"order_id": "D", "size": "a", "style": "bc", "status": "b"}]
    got = {(r.raw_id, r.previous_raw_id, r.previous_status, r.status, r.id_gap)
           for r in resends.repeated_status_lines(sales(spark, lines), block_rows).collect()}
    assert got == {(3, 2, "SHIPPED", "Cancelled", 1), (5, 4, "Cancelled", "Shipped", 1), (8, 7, "", " ", 1)}


def test_a_score_of_exactly_three_raises_no_alert(spark):
    """After half of the lines were cancelled, 27 of 36 make a score of exactly 3 and 28 one above it."""
    def day(text, lines, cancelled, who="Merchant"):
        return [{"date_text": text, "status": "Cancelled" if i < cancelled else "Shipped", "fulfilment": who} for i in range(lines)]

    for cancelled, alerts in ((27, 0), (28, 1)):
        star = star_of(spark, day("01-01-24", 4, 2) + day("01-29-24", 36, cancelled, "MERCHANT") + day("01-30-24", 19, 19))
        rows = cancellations.cancellation_alerts(star).collect()
        assert len(rows) == alerts
    assert (rows[0].fulfilment, rows[0].full_date, rows[0].baseline_rate_pct) == ("Merchant", dt.date(2024, 1, 29), 50.0)
    outside = star_of(spark, day("01-01-24", 4, 2) + day("01-30-24", 36, 36))  # 29 days later
    assert cancellations.cancellation_alerts(outside).count() == 0


def test_expected_cancellations_follow_the_mix(spark):
    line = lambda who, category, cancelled: {"fulfilment": who, "category": category, "sku": f"{category}-A-B",
                                             "status": "Cancelled" if cancelled else "Shipped"}
    rows = [line("Merchant", "Dress", i < 5) for i in range(10)] + [line("Platform", "Dress", i < 1) for i in range(2)]
    rows += [line("Platform", "Saree", i < 2) for i in range(20)] + [line("platform", None, False)]
    got = {r.fulfilment: r for r in cancellations.fulfilment_effect(star_of(spark, rows)).collect()}
    assert got["Merchant"].ratio == pytest.approx(1.0) and got["Merchant"].expected_cancelled == pytest.approx(5)
    assert sum(r.expected_cancelled for r in got.values()) == pytest.approx(8)
    assert got["Merchant"].adjusted_rate_pct == pytest.approx(100 * 8 / 33)


def test_promotions_count_once_per_line_in_any_order_and_case(spark):
    rows = [{"promotion_ids": t} for t in ("a, B", "b,A,a", " ,, ", None, "", "12, 0x1")]
    got = {r.promotion_id: (r.lines, r.net_revenue) for r in cancellations.promotion_performance(star_of(spark, rows)).collect()}
    assert got == {"A": (2, Decimal(20)), "B": (2, Decimal(20)), "": (3, Decimal(30)), "12": (1, Decimal(10)), "0X1": (1, Decimal(10))}


def test_headlines_with_each_line_at_its_latest_status(spark):
    rows = [{"status": "Shipped"}, {"status": "Shipped"}, {"status": "Cancelled"}, {"order_id": None}, {"order_id": None},
            {"order_id": "B", "fulfilment": "merchant"}, {"order_id": "B", "fulfilment": "Platform"}]
    got = {(r.basis, r.fulfilment): (r.lines, r.orders, r.net_revenue) for r in cancellations.restated_headlines(star_of(spark, rows)).collect()}
    assert got == {("loaded", None): (7, 2, Decimal(60)), ("current", None): (5, 2, Decimal(40)),
                   ("loaded", "Merchant"): (6, 2, Decimal(50)), ("current", "Merchant"): (4, 2, Decimal(30)),
                   ("loaded", "Platform"): (1, 1, Decimal(10)), ("current", "Platform"): (1, 1, Decimal(10))}


def test_dates_in_other_layouts_are_recovered(spark):
    texts = {" 2023-06-30 ": dt.date(2023, 6, 30), "6/30/23": dt.date(2023, 6, 30), "06/30/2023": dt.date(2023, 6, 30), "1/1/70": dt.date(1970, 1, 1),
             "06-30-2023": dt.date(2023, 6, 30), "2/29/23": None, "13-45-2023": None, "2023-06-30x": None, "soon": None, "": None, None: None,
             "6/30/1969": dt.date(1969, 6, 30), "2023/06/30": None, "06-30-23": "kept"}
    sales_rows = sales(spark, [{"date_text": t} for t in texts])
    empty = spark.createDataFrame([], INTERNATIONAL.staged_schema())
    got = {r.date_text: r.repaired_date for r in repaired_dates(sales_rows, empty).collect()}
    assert got == {t: d for t, d in texts.items() if d != "kept"}


def test_wholesale_lines_keep_their_money_and_find_their_members(spark, scratch):
    #       date, customer, sku, style, size, pcs, rate, gross
    rows = [("01-01-24", "Firm ", "k1-r-m", "K1", "M", "1", "5", "5.00"), ("01-01-24", "FIRM", "M", " K1-R-M ", "1", "1", "5", "7.00"),
            ("DATE", "CUSTOMER", "SKU", "STYLE", "SIZE", "PCS", "RATE", "GROSS AMT"), ("06-30-23", None, "K1-R-M", "K1", "M", "1", "5", None),
            (None, "", "gone", "K1", "M", "1", "5", "2.00"), ("01-01-24", "Firm.", None, "K1-R-M", None, "1", "5", "1.00")]
    star = star_of(spark, [{}], rows)
    wh = Warehouse(spark, f"file://{scratch}/wh")
    got = {r.wholesale_id: (r.date_key, r.product_key, r.customer_key, r.sku) for r in pipeline.build_wholesale(wh, star).collect()}
    assert got == {1: (1, 1, 1, "k1-r-m"), 2: (1, 1, 1, "K1-R-M"), 4: (None, 1, 2, "K1-R-M"), 5: (None, None, 2, "gone"),
                   6: (1, 1, 3, "K1-R-M")}
    assert wh.table("fact_wholesale").groupBy().sum("gross_amount").first()[0] == Decimal(15)
    assert {(r.missing_key, r.lines, r.gross_amount) for r in wh.table("wholesale_gaps").collect()} == {
        ("date_key", 2, Decimal(2)), ("product_key", 1, Decimal(2))}
    assert [r.raw_id for r in wholesale.shifted_rows(star.staged_international).orderBy("raw_id").collect()] == [2, 6]
