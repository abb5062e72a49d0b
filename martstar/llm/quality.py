"""Document quality from a text classifier and its site, by hierarchical empirical Bayes.

A classifier trained on labelled documents gives each document's own evidence.
Averages of that evidence over a host, and over a path of the host, say what to
expect there: a host is shrunk towards the global rate and a path towards its
host, the more so the fewer documents they have. The strength of the shrinkage
is estimated from the corpus itself, by the method of moments on grouped sums.
The site's log odds, with a limited weight, then move the document's own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import stored

#: At most about this many labelled documents train the classifier.
TRAINING_ROWS = 20_000
#: Words and runs of symbols, hashed to this many features.
FEATURES = 1 << 16
#: Share of the site's log odds that is added to the document's own.
SITE_WEIGHT = 0.25


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, good: str,
                   rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """A logistic regression on the words of a text; ``good`` is the label, an SQL condition on ``labels``.

    Without labelled documents there is no model.
    """
    known = labels.select(F.col(id_col), F.expr(good).cast("double").alias("good")).dropna().dropDuplicates([id_col])
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    train = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(chosen, id_col)
    train = stored(train, "labelled")
    return None if train.isEmpty() else Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", gaps=False, pattern=r"\p{L}+|[^\p{L}\s]+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="good", regParam=0.002, maxIter=40),
    ]).fit(train)


def _shrunk(groups: DataFrame, keys: list[str], prior: Column) -> DataFrame:
    """Posterior mean per group for rates with the given prior mean; ``n`` and ``total`` are the group's sums.

    The prior's weight, in documents, follows from how much the groups' rates differ
    beyond what their sizes explain.
    """
    rate, spread = F.col("total") / F.col("n"), prior * (1 - prior)
    sums = groups.filter("n > 1").agg(F.sum((F.col("n") - 1) * spread), F.sum(F.col("n") * (rate - prior) ** 2 - spread)).first()
    weight = min(1e4, max(1.0, (sums[0] or 0.0) / sums[1])) if sums[1] and sums[1] > 0 else 1e4
    return groups.select(*keys, ((F.col("total") + weight * prior) / (F.col("n") + weight)).alias("posterior"))


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def score(docs: DataFrame, model: PipelineModel | None, host: Column, path: Column, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Every row's id, ``text_score``, ``site_score`` and ``quality``, all probabilities of being good, and ``kept``.

    Null and empty texts are scored by the classifier's intercept and their site. A
    null host or path is a site of its own. Repeated rows count as often as they
    occur; an empty table gives no rows. Without a model every text scores 0.5 and is kept.
    """
    texts = docs.select(F.col(id_col), host.cast("string").alias("host"), path.cast("string").alias("path"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    own = vector_to_array("probability")[1] if model else F.lit(0.5)
    scored = stored((model.transform(texts) if model else texts).select(
        id_col, "host", "path", F.least(F.greatest(own, F.lit(1e-6)), F.lit(1 - 1e-6)).alias("text_score")), "scores")
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("total")), "paths")
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = _shrunk(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), ["host"],
                    F.lit(overall)).withColumnsRenamed({"host": "_host", "posterior": "expected"})
    within = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    sites = _shrunk(within, ["host", "path"], F.col("expected")).withColumnsRenamed({"host": "_host", "path": "_path"})
    odds = _log_odds(F.col("text_score")) + SITE_WEIGHT * (_log_odds(F.col("posterior")) - _log_odds(F.lit(overall)))
    return scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))).select(
        id_col, "host", "path", "text_score", F.col("posterior").alias("site_score"),
        (1 / (1 + F.exp(-odds))).alias("quality"), (odds >= 0).alias("kept"))
