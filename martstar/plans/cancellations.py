"""Why orders get cancelled: mix effects, unusual days, promotions, and figures restated for lines sent again."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.operators.facts import sized_broadcast
from martstar.operators.grouping import by, distinct_orders, group_ids, money_sum, rate_pct, with_group_ids
from martstar.operators.resends import order_line
from martstar.plans.reports import LIFT_ATTRIBUTES
from martstar.plans.star import Star

FULFILMENT = by("channel", "fulfilment")


def _lines() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("lines")


def _cancelled() -> Column:
    return F.count_if(F.col("is_cancelled") == 1).cast("bigint").alias("cancelled_lines")


def _spelled(groups: DataFrame, star: Star) -> DataFrame:
    """Add ``fulfilment`` to rows that carry the ``channel_key`` of their group's first line."""
    channel = star.dim_channel
    return groups.join(sized_broadcast(channel.df.select("channel_key", "fulfilment"), channel.rows), "channel_key", "left")


def fulfilment_effect(star: Star) -> DataFrame:
    """Compare each fulfilment type's cancellations with those that its products and places lead to expect.

    A segment is a product category in a delivery state. Its cancellation rate over all fulfilment types, times
    the type's lines there, summed over segments, is what the type would cancel if only its mix mattered.
    ``ratio`` above 1 means more than that. Fact lines are aggregated once; all else works on segments.
    """
    segment = [by("product", "category"), by("location", "ship_state")]
    lines = star.fact_lines(("channel", "product", "location"))
    dims = {g.dimension: star.dimension(g.dimension) for g in (FULFILMENT, *segment)}
    cells = with_group_ids(lines, dims, [FULFILMENT, *segment]).groupBy(FULFILMENT.gid, *(g.gid for g in segment)).agg(
        _lines(), _cancelled(), F.min("fact_id").alias("_first"), F.min_by("channel_key", "fact_id").alias("channel_key"))
    whole = Window.partitionBy(*(g.gid for g in segment))
    rate = F.sum("cancelled_lines").over(whole) / F.sum("lines").over(whole)
    groups = cells.withColumn("_expected", F.col("lines") * rate).groupBy(FULFILMENT.gid).agg(
        F.sum("lines").alias("lines"), F.sum("cancelled_lines").alias("cancelled_lines"),
        F.sum("_expected").alias("expected_cancelled"), F.min_by("channel_key", "_first").alias("channel_key"))
    # one row per fulfilment type is left, so a window over all of them is small
    everything = Window.partitionBy()
    overall = F.sum("cancelled_lines").over(everything) / F.sum("lines").over(everything)
    compared = groups.withColumn("ratio", F.try_divide("cancelled_lines", "expected_cancelled")).withColumn(
        "adjusted_rate_pct", F.col("ratio") * 100 * overall)
    return _spelled(compared, star).select("fulfilment", "lines", "cancelled_lines", "expected_cancelled", "ratio", "adjusted_rate_pct")


def _clearly_above(rows: DataFrame, base_lines: str, base_cancelled: str, least_lines: int, limit: int) -> DataFrame:
    """Rows whose cancellation rate exceeds a base rate by more than ``limit`` standard errors, with that ``score``.

    A base rate of 0 or 1 allows no statement. The comparison is made on whole numbers, so a score of exactly
    ``limit`` never passes.
    """
    n, x, base_n, base_x = (F.col(c).cast("decimal(18,0)") for c in ("lines", "cancelled_lines", base_lines, base_cancelled))
    # score = excess / sqrt(spread), both whole numbers
    scored = rows.withColumn("_excess", x * base_n - base_x * n).withColumn(
        "_spread", F.try_multiply(n, base_x * (base_n - base_x))).withColumn(
        "score", F.col("_excess").cast("double") / F.sqrt(F.nullif(F.col("_spread"), F.lit(0)).cast("double")))
    # a square beyond 38 digits lies so far from the limit that the rounded score decides
    exact = F.try_multiply("_excess", "_excess") > F.try_multiply(F.col("_spread"), F.lit(limit * limit).cast("decimal(9,0)"))
    return scored.filter((F.col("lines") >= least_lines) & (F.col("_excess") > 0) & F.coalesce(exact, F.col("score") > limit)
                         & F.col("score").isNotNull())


def cancellation_alerts(star: Star, days: int = 28, least_lines: int = 20, limit: int = 3) -> DataFrame:
    """Days on which a fulfilment type had clearly more cancellations than in the ``days`` before.

    The score is the day's excess over the earlier rate, in standard errors of a day with as many lines.
    """
    date = star.dim_date
    lines = with_group_ids(star.fact_lines(("date", "channel")), {"channel": star.dim_channel}, [FULFILMENT])
    daily = lines.groupBy(FULFILMENT.gid, "date_key").agg(
        _lines(), _cancelled(), F.min("fact_id").alias("_first"), F.min_by("channel_key", "fact_id").alias("_channel"))
    daily = daily.join(sized_broadcast(date.df.select("date_key", "full_date"), date.rows), "date_key")
    group = Window.partitionBy(FULFILMENT.gid)
    before = group.orderBy(F.unix_date("full_date")).rangeBetween(-days, -1)
    scored = daily.select(
        "*", F.min_by("_channel", "_first").over(group).alias("channel_key"),
        F.sum("lines").over(before).alias("_lines"), F.sum("cancelled_lines").over(before).alias("_cancelled"))
    alerts = _clearly_above(scored, "_lines", "_cancelled", least_lines, limit)
    return _spelled(alerts, star).select(
        "fulfilment", "full_date", "lines", "cancelled_lines", rate_pct("cancelled_lines", "lines").alias("cancellation_rate_pct"),
        rate_pct("_cancelled", "_lines").alias("baseline_rate_pct"), "score")


def promotion_codes(text: str) -> Column:
    """The distinct codes of a comma-separated list, in upper case; one empty code if there is none."""
    parts = F.transform(F.split(F.upper(F.coalesce(F.col(text), F.lit(""))), ","), lambda code: F.trim(code))
    codes = F.array_distinct(F.filter(parts, lambda code: code != ""))
    return F.when(F.size(codes) > 0, codes).otherwise(F.array(F.lit("")))


def promotion_performance(star: Star) -> DataFrame:
    """Cancellation rate, orders and net revenue per promotion; lines without one are under the empty code.

    A line counts in full under each of its codes, so promotions don't add up to the totals. The lines of an order
    meet before they are listed per code, so each line is shuffled once; those without an order are spread.
    """
    lines = star.lines_carrying((), promotion_ids=F.col("promotion_ids")).select(
        "order_id", F.when(F.col("order_id").isNull(), F.pmod("fact_id", F.lit(1024))).alias("_place"), "promotion_ids", "is_cancelled", "line_revenue")
    coded = lines.repartition("order_id", "_place").withColumn("promotion_id", F.explode(promotion_codes("promotion_ids")))
    orders = coded.groupBy("promotion_id", "order_id", "_place").agg(_lines(), _cancelled(), F.sum("line_revenue").alias("_revenue"))
    totals = orders.groupBy("promotion_id").agg(
        F.sum("lines").alias("lines"), F.count("order_id").alias("orders"), F.sum("cancelled_lines").alias("cancelled_lines"),
        money_sum("_revenue", "net_revenue"))
    return totals.select("promotion_id", "lines", "orders", "cancelled_lines",
                         rate_pct("cancelled_lines", "lines").alias("cancellation_rate_pct"), "net_revenue")


def restated_headlines(star: Star) -> DataFrame:
    """Revenue, order value and cancellation rate on two bases: all reports, and each order line's latest one.

    ``basis`` is 'loaded' or 'current'; a NULL fulfilment holds the total. Lines are first reduced to one row per
    order line, which carries the sums of all its reports and the values of the latest; both bases follow from it.
    """
    lines = star.lines_carrying(("channel",), _line=order_line())
    tagged = with_group_ids(lines, {"channel": star.dim_channel}, [FULFILMENT])
    order_lines = tagged.groupBy("_line", "order_id", "channel_key", FULFILMENT.gid).agg(
        _lines(), _cancelled(), F.sum("line_revenue").alias("_revenue"), F.min("fact_id").alias("_first"),
        F.max_by("is_cancelled", "fact_id").cast("bigint").alias("_cancelled_now"), F.max_by("line_revenue", "fact_id").alias("_revenue_now"))
    sums = order_lines.rollup(FULFILMENT.gid).agg(
        F.sum("lines").alias("loaded_lines"), F.sum("cancelled_lines").alias("loaded_cancelled"), money_sum("_revenue", "loaded_revenue"),
        F.count(F.lit(1)).alias("current_lines"), F.sum("_cancelled_now").alias("current_cancelled"),
        money_sum("_revenue_now", "current_revenue"), distinct_orders(),
        F.when(F.grouping(FULFILMENT.gid) == 0, F.min_by("channel_key", "_first")).alias("channel_key"))
    bases = F.array(*[F.struct(F.lit(b).alias("basis"), F.col(f"{b}_lines").alias("lines"), F.col(f"{b}_cancelled").alias("cancelled"),
                               F.col(f"{b}_revenue").alias("net_revenue")) for b in ("loaded", "current")])
    rows = _spelled(sums, star).select("fulfilment", "orders", F.inline(bases))
    return rows.select("basis", "fulfilment", "lines", "orders", "net_revenue",
                       F.try_divide(F.col("net_revenue").cast("double"), F.col("orders").cast("double")).alias("net_aov"),
                       rate_pct("cancelled", "lines").alias("cancellation_rate_pct"))


def cancellation_hotspots(star: Star, depth: int = 3, least_lines: int = 20, limit: int = 3) -> DataFrame:
    """Combinations of up to ``depth`` attributes that cancel clearly more than any simpler combination explains.

    A combination fixes the values of some attributes; its simpler ones leave one of them out. Its rate is compared
    with the highest rate among those. Fact lines are reduced once to cells, one per set of attribute values that
    occurs; all combinations are sums of cells.
    """
    names = [attribute for attribute, _ in LIFT_ATTRIBUTES]
    lines = star.fact_lines(tuple(dict.fromkeys(dim for _, dim in LIFT_ATTRIBUTES)))
    for name, where in LIFT_ATTRIBUTES:
        dim = star.dimension(where)
        lines = lines.join(sized_broadcast(group_ids(dim, [name], f"g_{name}"), dim.rows), dim.key)
    keys = {star.dimension(where).key for _, where in LIFT_ATTRIBUTES}
    cells = lines.groupBy(*(f"g_{name}" for name in names)).agg(
        _lines(), _cancelled(), F.min("fact_id").alias("_first"), *(F.min_by(key, "fact_id").alias(key) for key in keys)).checkpoint()

    chosen = [F.struct(F.lit(",".join(c)).alias("attributes"), *(
        (F.col(f"g_{name}") if name in c else F.lit(None).cast("bigint")).alias(f"g_{name}") for name in names))
        for size in range(depth + 1) for c in combinations(names, size)]
    groups = [f"g_{name}" for name in names]
    sums = cells.select(F.inline(F.array(*chosen)), "lines", "cancelled_lines").groupBy("attributes", *groups).agg(
        F.sum("lines").alias("lines"), F.sum("cancelled_lines").alias("cancelled_lines")).checkpoint()

    # each combination meets its simpler ones by their names and values
    fixed = F.split("attributes", ",")
    simpler = F.transform(F.filter(fixed, lambda name: name != ""), lambda out: F.struct(
        F.array_join(F.array_remove(fixed, out), ",").alias("attributes"),
        *(F.when(out != name, F.col(f"g_{name}")).alias(f"g_{name}") for name in names)))
    place = F.xxhash64("attributes", *(F.coalesce(g, F.lit(0)) for g in groups))
    base = sums.select(place.alias("_simpler"), F.col("lines").alias("_lines"), F.col("cancelled_lines").alias("_cancelled"))
    asked = sums.select("*", F.explode(simpler).alias("_s")).withColumn(
        "_simpler", F.xxhash64("_s.attributes", *(F.coalesce(F.col(f"_s.{g}"), F.lit(0)) for g in groups))).drop("_s")
    highest = F.max_by(F.struct("_lines", "_cancelled"), F.col("_cancelled") / F.col("_lines")).alias("_base")
    compared = asked.join(base, "_simpler").groupBy("attributes", *groups, "lines", "cancelled_lines").agg(highest).select("*", "_base.*")
    found = _clearly_above(compared, "_lines", "_cancelled", least_lines, limit)

    for name, where in LIFT_ATTRIBUTES:  # spelled as on the first fact line of the value
        dim = star.dimension(where)
        first = cells.groupBy(f"g_{name}").agg(F.min_by(dim.key, "_first").alias(dim.key))
        shown = first.join(sized_broadcast(dim.df.select(dim.key, name), dim.rows), dim.key).drop(dim.key)
        found = found.join(shown, f"g_{name}", "left")
    return found.select("attributes", *names, "lines", "cancelled_lines", rate_pct("cancelled_lines", "lines").alias("cancellation_rate_pct"),
                        rate_pct("_cancelled", "_lines").alias("simpler_rate_pct"), "score")
