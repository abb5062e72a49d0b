"""Models: held-out accuracy of the risk model, coverage of segments and forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martstar.operators.models import binned_auc
from martstar.plans import reports
from martstar.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return Star.from_exports(spark, str(data_dir / "sf0.01"))


def test_risk_model_beats_rate_by_fulfilment_on_held_out_lines(star):
    """Neither the line's quantity nor its amount is a feature, as both tell the outcome."""
    lines = star.fact.join(star.dim_channel.df, "channel_key")
    rates = lines.groupBy("fulfilment").agg(F.avg("is_cancelled").alias("score"))
    alone = binned_auc(lines.join(rates, "fulfilment").select("score", F.col("is_cancelled").alias("label")))
    assert reports.cancellation_risk_auc(star) > alone


def test_risk_model_scores_every_line(star):
    scored = reports.cancellation_risk_model(star)
    assert scored.count() == star.fact.count()
    assert scored.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0


def test_every_buyer_gets_one_segment(star):
    segments = reports.customer_segments(star)
    exact = reports.international_revenue_by_customer(star)
    assert segments.count() == exact.count()
    assert segments.select("segment").distinct().count() > 1


def test_forecast_covers_each_category(star):
    horizon = 14
    out = reports.daily_units_forecast(star, horizon)
    categories = reports.return_rate_by_category(star).count()
    assert out.count() == categories * horizon
    assert out.filter(F.col("forecast_units") < 0).count() == 0
    last = star.clean.filter("sale_date <= current_date() and sku != ''").agg(F.max("sale_date")).first()[0]
    assert out.agg(F.min("forecast_date")).first()[0] == last + dt.timedelta(days=1)
