"""Approximate answers against exact ones computed by brute force on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from martstar.plans import jobs, reports
from martstar.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, small):
    return Star.from_exports(spark, small)


def test_distinct_orders_by_state_within_error(star):
    approx = {r.ship_state: r.approx_orders for r in reports.approx_distinct_orders_by_state(star).collect()}
    exact = {r.ship_state: r.orders for r in reports.cancellation_by_state(star).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        if n < 100:
            assert approx[state] == n
        else:
            assert abs(approx[state] - n) <= 0.05 * n


def test_distinct_products_by_month_within_error(star):
    approx = {(r.year_num, r.month_num): r.approx_products for r in reports.approx_distinct_skus_by_month(star).collect()}
    date = star.dim_date.df
    exact = (star.fact.join(date, "date_key").groupBy("year_num", "month_num")
             .agg(F.count_distinct("product_key").alias("n")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        got = approx[(r.year_num, r.month_num)]
        assert got == r.n if r.n < 100 else abs(got - r.n) <= 0.05 * r.n


def test_heavy_hitters_bounds(star):
    counts = {r.product_key: r["count"] for r in star.fact.groupBy("product_key").count().collect()}
    n = sum(counts.values())
    got = {r.product_key: r.est_lines for r in reports.approx_heavy_hitter_skus(star).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert key not in got


def test_order_value_quantiles_rank_condition(star):
    orders = reports.order_summary(star).select("order_id", "net_revenue")
    lines = star.fact_lines(("channel",))
    first = lines.groupBy("order_id").agg(F.min_by("channel_key", "fact_id").alias("channel_key"))
    fulfil = star.dim_channel.df.select("channel_key", F.lower("fulfilment").alias("f"))
    values = {}
    for r in orders.join(first, "order_id").join(fulfil, "channel_key").collect():
        values.setdefault(r.f, []).append(r.net_revenue)
    for r in reports.approx_order_value_quantiles(star).collect():
        group = sorted(values[r.fulfilment.lower()])
        assert r.orders == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in group if x < v) / len(group)
            at_most = sum(1 for x in group if x <= v) / len(group)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_sample_is_repeatable_and_sized(star):
    a = reports.sampled_line_audit(star, seed=5)
    b = reports.sampled_line_audit(star, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    per_state = {r.order_state: r["count"] for r in star.fact.groupBy("order_state").count().collect()}
    kept = {r.order_state: r["count"] for r in a.groupBy("order_state").count().collect()}
    for state, n in per_state.items():
        assert abs(kept.get(state, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_components_group_skus_sharing_a_listing(spark, small):
    out = jobs.product_reference_components(spark, small)
    rows = out.collect()
    assert len({r.first_raw_id for r in rows}) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r.component_id] = sizes.get(r.component_id, 0) + 1
        assert r.component_id <= r.first_raw_id
    for r in rows:
        assert r.component_size == sizes[r.component_id]


def test_a_long_chain_is_one_component(spark):
    from martstar.operators.components import components_by_value

    chain = [(i, f"v{j}") for i in range(1000) for j in (i, i + 1)] + [(5000, None), (5001, "alone")]
    rows = components_by_value(spark.createDataFrame(chain, "node long, value string"), "node", "value", "family")
    got = {r.node: r.family for r in rows.collect()}
    assert got == {i: 0 for i in range(1000)} | {5000: 5000, 5001: 5001}
