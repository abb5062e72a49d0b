"""Joins and groupings of sales lines that don't fit a broadcast: right rows, evenly dealt, and narrow when shuffled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fixture_rows import staged_master, staged_sales
from martstar.operators import dimensions as dm
from martstar.operators import facts as fx
from martstar.operators import profile
from martstar.plans import cancellations, jobs, reports
from martstar.plans.star import Star


@pytest.fixture()
def large(spark, monkeypatch):
    """Treats every dimension as too large for a broadcast, and a text on five lines as frequent."""
    monkeypatch.setattr(fx, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(dm, "FREQUENT_LINES", 5)
    monkeypatch.setattr(reports, "FREQUENT_LINES", 5, raising=False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def rows(df):
    return sorted(map(repr, df.collect()))


def one_product(spark, lines: int = 400):
    """Lines that share one SKU, place and channel; made up for the test."""
    return staged_sales(spark, [(i, f"A{i}", "04-30-22", "Shipped", "Platform", "K1", "1", "10.00", "Pune") for i in range(1, lines + 1)])


def test_lines_of_a_frequent_product_are_spread_over_the_tasks(spark, large):
    fact = Star(one_product(spark), staged_master(spark)).fact
    sizes = [r["count"] for r in fact.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 200


def test_shuffled_lookups_find_the_same_rows(spark, request):
    def answers():
        star = Star(staged_sales(spark), staged_master(spark))
        return [rows(df) for df in (star.fact, reports.sales_performance(star), reports._attribute_lines(star).select(
            "fact_id", "category", "size", "ship_state", "fulfilment", "usual_price"))]

    broadcast = answers()
    request.getfixturevalue("large")
    assert answers() == broadcast


def test_mismatches_count_lines_though_spellings_are_compared(spark):
    star = Star(staged_sales(spark), staged_master(spark))
    dims = {n: star.dimension(n) for n in ("date", "product", "location", "channel")}
    dims["location"].df = dims["location"].df.limit(0)
    from martstar.operators.checks import dimension_mismatches

    assert {r[0]: r[1] for r in dimension_mismatches(star.clean, dims).collect()} == {"date": 1, "product": 2, "location": 14, "channel": 0}


def test_verbatim_repeats_meet_by_a_digest(spark, capsys):
    found = profile.exact_duplicate_lines(staged_sales(spark))
    assert [tuple(r) for r in found.collect()] == [(1, 2, "A1", "K1")]
    assert "promotion_ids" not in "".join(re.findall(r"hashpartitioning\(.*", plan(found, capsys)))


def test_lines_are_shuffled_once_for_promotions(spark, capsys):
    found = cancellations.promotion_performance(Star(staged_sales(spark), staged_master(spark)))
    assert {(r.promotion_id, r.lines, r.orders) for r in found.collect()} == {("P1", 11, 10), ("P2", 11, 10)}
    assert not re.search(r"hashpartitioning\(promotion_id#\d+, order_id", plan(found, capsys))


def test_foreign_keys_are_looked_up_once(spark, small, capsys):
    found = jobs.foreign_key_violations(spark, small)
    assert found.isEmpty() and "raw_sales.parquet" not in plan(found, capsys)


def test_shuffled_lookups_are_dealt_by_the_number_of_lines(spark, large, monkeypatch):
    monkeypatch.setattr(fx, "LINES_PER_TASK", 10)
    assert Star(one_product(spark), staged_master(spark)).fact.rdd.getNumPartitions() == 40


def test_risk_features_shuffle_lines_once(spark, large, monkeypatch):
    joined = []
    monkeypatch.setattr(fx, "spread_join", lambda *given, join=fx.spread_join: joined.append(given[3]) or join(*given))
    monkeypatch.setattr(reports, "spread_join", fx.spread_join, raising=False)
    reports._attribute_lines(Star(staged_sales(spark), staged_master(spark)))
    assert ["product_key"] not in joined and joined.count(["_s0"]) == 1


def test_lines_are_not_sorted_by_collated_text(spark, capsys):
    made_up = [(i, f"A{i % 3}", "04-30-22", "Shipped", "Platform", sku, "1", "10.00", "Pune")
               for i, sku in enumerate(["K1", "k1", "Kā", "ka", "KA", "kā", None, "k2", "K1"], 1)]
    found = profile.duplicate_profile(staged_sales(spark, made_up))
    keys = {(f"A{row[0] % 3}", row[5].lower().replace("ā", "a")) for row in made_up if row[5] is not None}
    assert tuple(found.first()) == (9, len(keys), 9 - len(keys))
    for report in (profile.distinct_skus(staged_sales(spark)), dm.product_disagreements(Star(staged_sales(spark)).clean, staged_master(spark))):
        assert re.search(r"HashAggregate\(keys=\[sku#\d+\], functions=\[partial_count", plan(report, capsys))


def test_order_lines_are_profiled_by_tasks_for_their_number(spark, monkeypatch, capsys):
    few = profile.duplicate_profile(staged_sales(spark))
    monkeypatch.setattr(fx, "LINES_PER_TASK", 1)
    many = profile.duplicate_profile(staged_sales(spark))
    assert rows(many) == rows(few)
    assert re.search(r"hashpartitioning\(_line#\d+, 14\), REPARTITION_BY_NUM", plan(many, capsys))


def test_orders_of_a_board_are_dealt_by_the_number_of_lines(spark, large, monkeypatch, capsys):
    star = Star(staged_sales(spark), staged_master(spark))
    few = rows(reports.sales_performance(star))
    monkeypatch.setattr(fx, "LINES_PER_TASK", 1)
    board = reports.sales_performance(star)
    assert rows(board) == few
    assert re.search(r"hashpartitioning\(_gid_date#\d+L, _gid_product#\d+L, order_id#\d+, \d\d\), REPARTITION_BY_NUM", plan(board, capsys))
