"""Models over the star: cancellation risk, buyer segments and a daily units forecast.

Training runs on Spark MLlib, whose estimators aggregate gradients and cluster
statistics across partitions; the only driver-side state is the fitted model
(coefficients, centres, category indexes), whose size depends on the number of
features, not on the data. The forecast fits one small regression per product
category with ``applyInPandas``: lines are first aggregated to one row per
category and day, so each group holds at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.operators.sketches import SAMPLE_SCALE

# descriptive attributes used as categorical features of a line
RISK_CATEGORICAL = ("fulfilment", "sales_channel", "b2b", "category", "size", "ship_state")
# share of lines held out from training, chosen by a hash of the line id
HOLDOUT_SHARE = 0.2


def _holdout(key: str, seed: int) -> F.Column:
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(SAMPLE_SCALE))
    return bucket < F.lit(int(HOLDOUT_SHARE * SAMPLE_SCALE))


def risk_features(lines: DataFrame) -> DataFrame:
    """Line features: lower-cased descriptive attributes and the product's usual price; label is_cancelled.

    The line's own quantity and amount are left out: both are often emptied when a line
    is cancelled, so they tell the outcome.

    Category values are prefixed so that the empty value is a label of its own.
    """
    cols = [F.concat(F.lit("v:"), F.lower(F.coalesce(F.col(c), F.lit("")))).alias(c) for c in RISK_CATEGORICAL]
    return lines.select(
        "fact_id", *cols, F.log1p(F.coalesce("usual_price", F.lit(0.0))).alias("log_price"),
        F.col("is_cancelled").cast("double").alias("label"),
    )


def cancellation_risk(lines: DataFrame, seed: int = 7) -> tuple[DataFrame, float]:
    """Fit a logistic regression on 80% of lines and score every line; also the held-out ROC AUC."""
    data = risk_features(lines).withColumn("held_out", _holdout("fact_id", seed))
    stages = [StringIndexer(inputCols=list(RISK_CATEGORICAL), outputCols=[f"{c}_ix" for c in RISK_CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in RISK_CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in RISK_CATEGORICAL], handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in RISK_CATEGORICAL] + ["log_price"],
                              outputCol="features"),
              LogisticRegression(maxIter=30, regParam=0.01, labelCol="label", featuresCol="features")]
    model = Pipeline(stages=stages).fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    auc = binned_auc(scored.filter(F.col("held_out")).select(
        vector_to_array("probability")[1].alias("score"), "label"))
    out = scored.select(
        "fact_id", F.col("label").cast("tinyint").alias("is_cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
        F.col("prediction").cast("tinyint").alias("predicted_cancelled"),
        F.when(F.col("held_out"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )
    return out, auc


# score bins for the ROC area; ties within a bin count half
AUC_BINS = 10_000


def binned_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of (score in [0, 1], label) from a fixed-size score histogram."""
    bins = scored.groupBy(F.least(F.floor(F.col("score") * AUC_BINS), F.lit(AUC_BINS - 1)).alias("b")).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"), F.count(F.when(F.col("label") == 0, 1)).alias("neg"))
    rows = sorted((r.b, r.pos, r.neg) for r in bins.collect())
    negatives_below, area = 0, 0.0
    for _, pos, neg in rows:
        area += pos * (negatives_below + 0.5 * neg)
        negatives_below += neg
    total_pos = sum(r[1] for r in rows)
    total_neg = sum(r[2] for r in rows)
    return area / (total_pos * total_neg) if total_pos and total_neg else float("nan")


def buyer_features(wholesale: DataFrame, sizes: list[str]) -> DataFrame:
    """Per buyer (trimmed, NULL as empty, match rule): volume, value and size mix."""
    from martstar.functions.text import blank_if_null, match_key

    rows = wholesale.select("raw_id", F.trim(blank_if_null("customer")).alias("customer"), "pcs", "gross_amount",
                            F.upper(F.trim(blank_if_null("size"))).alias("size_band"))
    exact = rows.groupBy("customer", "size_band").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("pcs").alias("_pcs"), F.sum("gross_amount").alias("_gross"),
        F.min("raw_id").alias("_first"))
    mix = [F.sum(F.when(F.col("size_band") == s, F.col("_pcs"))).alias(f"_pcs_{i}") for i, s in enumerate(sizes)]
    per = exact.groupBy(match_key("customer").alias("_g")).agg(
        F.min_by("customer", "_first").alias("customer"), F.sum("_lines").alias("lines"),
        F.sum("_pcs").alias("pieces"), F.sum("_gross").alias("gross"), *mix)
    total = F.greatest(F.coalesce(F.col("pieces"), F.lit(0)), F.lit(1)).cast("double")
    shares = [(F.coalesce(F.col(f"_pcs_{i}"), F.lit(0)).cast("double") / total).alias(f"share_{i}")
              for i in range(len(sizes))]
    shares.append((1 - sum((s for s in shares), F.lit(0.0))).alias(f"share_{len(sizes)}"))  # all other sizes together
    return per.select(
        "customer", F.col("lines").cast("bigint"), F.coalesce("pieces", F.lit(0)).cast("bigint").alias("pieces"),
        F.coalesce("gross", F.lit(0)).cast("decimal(22,2)").alias("gross_amount"),
        F.log1p(F.col("lines").cast("double")).alias("f_lines"),
        F.log1p(F.coalesce("pieces", F.lit(0)).cast("double")).alias("f_pieces"),
        F.log1p(F.greatest(F.coalesce(F.col("gross").cast("double"), F.lit(0.0)) / F.col("lines"), F.lit(0.0)))
        .alias("f_line_value"),
        *shares,
    )


def buyer_segments(wholesale: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means segments of wholesale buyers on scaled volume, line value and size-mix features."""
    sizes = [r[0] for r in wholesale.select(F.upper(F.trim(F.coalesce("size", F.lit("")))).alias("s"))
             .groupBy("s").count().orderBy(F.desc("count"), "s").limit(12).collect()]
    feats = buyer_features(wholesale, sizes)
    inputs = ["f_lines", "f_pieces", "f_line_value"] + [f"share_{i}" for i in range(len(sizes) + 1)]
    assembled = VectorAssembler(inputCols=inputs, outputCol="raw_features").transform(feats)
    scaled = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True).fit(assembled).transform(
        assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "customer", F.col("segment").cast("int"), "lines", "pieces", "gross_amount")


#: No marketplace sale is older than this.
FIRST_SALES = dt.date(2000, 1, 1)

FORECAST_SCHEMA = T.StructType([
    T.StructField("group_id", T.LongType()), T.StructField("forecast_date", T.DateType()),
    T.StructField("forecast_units", T.DoubleType()),
])


def _fit_and_forecast(horizon: int, start: dt.date, end: dt.date):
    def forecast(history: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(start, end, freq="D")
        units = history.set_index(pd.to_datetime(history["full_date"]))["units"].reindex(days, fill_value=0.0)
        t = np.arange(len(days), dtype=float)

        def design(tt, dows):
            cols = [np.ones_like(tt), tt / max(len(days), 1)]
            cols += [(dows == d).astype(float) for d in range(1, 7)]
            return np.column_stack(cols)

        x = design(t, days.dayofweek.values)
        coef, *_ = np.linalg.lstsq(x, units.values.astype(float), rcond=None)
        future = pd.date_range(end + dt.timedelta(days=1), periods=horizon, freq="D")
        tf = np.arange(len(days), len(days) + horizon, dtype=float)
        pred = np.clip(design(tf, future.dayofweek.values) @ coef, 0.0, None)
        return pd.DataFrame({"group_id": history["group_id"].iloc[0], "forecast_date": future.date,
                             "forecast_units": pred})

    return forecast


def units_forecast(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast units per group for ``horizon`` days after the history ends.

    ``daily`` holds (group_id, full_date, units). The history is the span
    between the first and the last plausible date, that is from ``FIRST_SALES``
    to the current day, so far-off dates from unreadable texts do not stretch it;
    every day in it counts, zero when nothing sold. Each group fits a linear trend plus day-of-week effects.
    """
    daily = daily.filter(F.col("full_date").between(F.lit(FIRST_SALES), F.current_date()))
    start, end = daily.agg(F.min("full_date"), F.max("full_date")).first()
    return daily.groupBy("group_id").applyInPandas(_fit_and_forecast(horizon, start, end), FORECAST_SCHEMA)
