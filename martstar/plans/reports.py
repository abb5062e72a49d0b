"""Reports over the sales star: revenue, order value and cancellation.

Each function takes a ``Star`` and returns a lazy DataFrame. Fact lines are
requested with only the dimension keys a report needs, groups by dimension
attributes go through ``operators.grouping`` (bigint group ids on the fact,
collation only on dimensions), and distinct order counts use Spark's
multi-phase distinct aggregation, which partitions on (group, order) and so is
not hurt by a group holding most lines.

Rates are percentages of lines; the cancellation rate counts returns as
cancelled. Revenue is gross (``amount``) or net (``line_revenue``, nothing for
cancelled lines), summed in rupees with no currency conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martstar.functions.text import match_key
from martstar.operators import facts as fx
from martstar.operators.facts import sized_broadcast
from martstar.operators.grouping import (
    by,
    dense_rank_desc,
    distinct_orders,
    grouped_report,
    money_sum,
    rate_pct,
)
from martstar.plans.star import Star
from martstar.session import shared_folder


def _dims(star: Star, *names: str) -> dict:
    return {n: star.dimension(n) for n in names}


def _lines(star: Star, *dims: str) -> DataFrame:
    return star.fact_lines(tuple(dims))


def _count(name: str):
    return F.count(F.lit(1)).cast("bigint").alias(name)


def _count_flag(flag: str, name: str):
    return F.count_if(F.col(flag) == 1).cast("bigint").alias(name)


# default groupings of the two dashboard boards
SALES_BOARD = (by("date", "year_num", "month_num"), by("product", "category"))
DRIVERS_BOARD = (by("channel", "fulfilment"), by("product", "category"))


# Totals over the whole fact ------------------------------------------------


def total_revenue(star: Star) -> DataFrame:
    """lines, distinct orders, gross and net revenue over all fact lines."""
    return _lines(star).agg(
        _count("lines"), distinct_orders(), money_sum("amount", "gross_revenue"), money_sum("line_revenue", "net_revenue")
    )


def average_order_value(star: Star) -> DataFrame:
    """Gross and net revenue per distinct order; NULL when there are no orders."""
    totals = _lines(star).agg(distinct_orders(), F.sum("amount").alias("_gross"), F.sum("line_revenue").alias("_net"))
    return totals.select(
        "orders",
        F.try_divide(F.col("_gross").cast("double"), F.col("orders").cast("double")).alias("gross_aov"),
        F.try_divide(F.col("_net").cast("double"), F.col("orders").cast("double")).alias("net_aov"),
    )


def cancellation_rate(star: Star) -> DataFrame:
    """Share of fact lines flagged cancelled (returns included), in percent."""
    totals = _lines(star).agg(_count("lines"), _count_flag("is_cancelled", "cancelled_lines"))
    return totals.select("lines", "cancelled_lines", rate_pct("cancelled_lines", "lines").alias("cancellation_rate_pct"))


def order_state_distribution(star: Star) -> DataFrame:
    """Fact lines per order state, most frequent first."""
    return (
        _lines(star).groupBy("order_state").agg(_count("line_count"))
        .orderBy(F.desc("line_count"), F.asc("order_state"))
    )


# By one dimension attribute ----------------------------------------------


def cancellation_by_fulfilment(star: Star) -> DataFrame:
    """Cancellation rate of fact lines by who fulfils the order."""
    report = grouped_report(
        _lines(star, "channel"), _dims(star, "channel"), [by("channel", "fulfilment")],
        [_count("lines"), _count_flag("is_cancelled", "cancelled_lines")],
    )
    return report.withColumn("cancellation_rate_pct", rate_pct("cancelled_lines", "lines"))


def revenue_by_fulfilment(star: Star) -> DataFrame:
    """Gross and net revenue, lines and orders by fulfilment type."""
    return grouped_report(
        _lines(star, "channel"), _dims(star, "channel"), [by("channel", "fulfilment")],
        [_count("lines"), distinct_orders(), money_sum("amount", "gross_revenue"),
         money_sum("line_revenue", "net_revenue")],
    )


def b2b_vs_consumer(star: Star) -> DataFrame:
    """Business against consumer buyers: orders, net revenue, order value, cancellation rate."""
    report = grouped_report(
        _lines(star, "channel"), _dims(star, "channel"), [by("channel", "b2b")],
        [_count("lines"), distinct_orders(), money_sum("line_revenue", "net_revenue"),
         _count_flag("is_cancelled", "_cancelled")],
    )
    return report.select(
        "b2b", "lines", "orders", "net_revenue",
        F.try_divide(F.col("net_revenue").cast("double"), F.col("orders").cast("double")).alias("net_aov"),
        rate_pct("_cancelled", "lines").alias("cancellation_rate_pct"),
    )


def cancellation_by_state(star: Star) -> DataFrame:
    """Cancellation rate, orders and net revenue by delivery state."""
    report = grouped_report(
        _lines(star, "location"), _dims(star, "location"), [by("location", "ship_state")],
        [_count("lines"), distinct_orders(), _count_flag("is_cancelled", "cancelled_lines"),
         money_sum("line_revenue", "net_revenue")],
    )
    return report.select("ship_state", "lines", "orders", "cancelled_lines",
                         rate_pct("cancelled_lines", "lines").alias("cancellation_rate_pct"), "net_revenue")


def revenue_share_by_state(star: Star) -> DataFrame:
    """Each delivery state's share of total net revenue and its rank (ties share a rank)."""
    report = grouped_report(
        _lines(star, "location"), _dims(star, "location"), [by("location", "ship_state")],
        [money_sum("line_revenue", "net_revenue"), F.min("fact_id").alias("first_fact")],
    )
    # one row per state group, so the unpartitioned window spans groups, not lines
    shared = report.withColumn("_total", F.sum("net_revenue").over(Window.partitionBy()))
    ranked = dense_rank_desc(shared, "net_revenue", ["first_fact"], "rank")
    return ranked.select(
        "ship_state", "net_revenue",
        F.try_divide(F.lit(100.0) * F.col("net_revenue").cast("double"), F.col("_total").cast("double")).alias("share_pct"),
        "rank",
    )


def return_rate_by_category(star: Star) -> DataFrame:
    """Return rate and returned value by product category."""
    report = grouped_report(
        _lines(star, "product"), _dims(star, "product"), [by("product", "category")],
        [_count("lines"), _count_flag("is_returned", "returned_lines"),
         money_sum(F.when(F.col("is_returned") == 1, F.col("amount")), "returned_amount")],
    )
    return report.select("category", "lines", "returned_lines",
                         rate_pct("returned_lines", "lines").alias("return_rate_pct"), "returned_amount")


def cancellation_by_category_size(star: Star) -> DataFrame:
    """Cancellation and return rates by product category and size."""
    report = grouped_report(
        _lines(star, "product"), _dims(star, "product"), [by("product", "category", "size")],
        [_count("lines"), _count_flag("is_cancelled", "cancelled_lines"), _count_flag("is_returned", "returned_lines")],
    )
    return report.select("category", "size", "lines", "cancelled_lines", "returned_lines",
                         rate_pct("cancelled_lines", "lines").alias("cancellation_rate_pct"),
                         rate_pct("returned_lines", "lines").alias("return_rate_pct"))


def cancellation_drivers(star: Star, groupings=None) -> DataFrame:
    """Cancellation drivers board: lines, cancellation and return rates by the given attributes
    (fulfilment type and product category by default)."""
    groupings = DRIVERS_BOARD if groupings is None else groupings
    report = cancellation(star, groupings)
    attrs = [a for g in groupings for a in g.attributes]
    return report.select(*attrs, "lines", "cancelled_lines", "returned_lines", "cancellation_rate_pct",
                         "return_rate_pct")


def _dimensions_of(groupings) -> tuple[str, ...]:
    return tuple(dict.fromkeys(g.dimension for g in groupings))


def measures_by(star: Star, groupings, measures, counted: str | None = None) -> DataFrame:
    """Aggregate ``measures`` over fact lines grouped by any dimension attributes.

    ``groupings`` is a list of ``by(dimension, *attributes)``; only the named
    dimensions are looked up. With no groupings the measures cover all lines.
    """
    groupings = list(groupings)
    if not groupings:
        return _lines(star).agg(*measures)
    dims = _dimensions_of(groupings)
    return grouped_report(star.fact_lines(tuple(dims), groupings), _dims(star, *dims), groupings, measures, counted)


def revenue(star: Star, groupings=()) -> DataFrame:
    """Lines, orders, gross and net revenue, optionally by dimension attributes."""
    return measures_by(star, groupings, [_count("lines"), distinct_orders(), money_sum("amount", "gross_revenue"),
                                         money_sum("line_revenue", "net_revenue")])


def order_value(star: Star, groupings=()) -> DataFrame:
    """Gross and net revenue per distinct order, optionally by dimension attributes."""
    out = measures_by(star, groupings, [distinct_orders(), F.sum("amount").alias("_gross"),
                                        F.sum("line_revenue").alias("_net")])
    keep = [c for c in out.columns if c not in ("orders", "_gross", "_net")]
    return out.select(*keep, "orders",
                      F.try_divide(F.col("_gross").cast("double"), F.col("orders").cast("double")).alias("gross_aov"),
                      F.try_divide(F.col("_net").cast("double"), F.col("orders").cast("double")).alias("net_aov"))


def cancellation(star: Star, groupings=()) -> DataFrame:
    """Lines, cancelled and returned lines and their rates, optionally by dimension attributes."""
    out = measures_by(star, groupings, [_count("lines"), _count_flag("is_cancelled", "cancelled_lines"),
                                        _count_flag("is_returned", "returned_lines")])
    return out.withColumn("cancellation_rate_pct", rate_pct("cancelled_lines", "lines")).withColumn(
        "return_rate_pct", rate_pct("returned_lines", "lines"))


def sales_performance(star: Star, groupings=None) -> DataFrame:
    """Sales performance board: revenue, orders, units and order value by the given attributes
    (month and product category by default)."""
    groupings = SALES_BOARD if groupings is None else groupings
    report = measures_by(
        star, groupings,
        [_count("lines"), distinct_orders(), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
         money_sum("amount", "gross_revenue"), money_sum("line_revenue", "net_revenue")],
        counted="order_id",
    )
    return report.withColumn(
        "net_aov", F.try_divide(F.col("net_revenue").cast("double"), F.col("orders").cast("double"))
    )


# attributes whose values are ranked as cancellation drivers, with their dimension
LIFT_ATTRIBUTES = (
    ("fulfilment", "channel"), ("sales_channel", "channel"), ("b2b", "channel"),
    ("category", "product"), ("size", "product"), ("ship_state", "location"),
)


def cancellation_lift_by_attribute(star: Star) -> DataFrame:
    """Per attribute value: cancellation rate and its lift over the overall rate."""
    lines = _lines(star, "channel", "product", "location")
    dims = _dims(star, "channel", "product", "location")
    parts = []
    for attribute, dim in LIFT_ATTRIBUTES:
        report = grouped_report(lines, dims, [by(dim, attribute)],
                                [_count("lines"), _count_flag("is_cancelled", "cancelled_lines")])
        parts.append(report.select(F.lit(attribute).alias("attribute"), F.col(attribute).cast("string").alias("value"),
                                   "lines", "cancelled_lines"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # each attribute's groups partition all fact lines, so its group sums give the overall rate
    per_attribute = Window.partitionBy("attribute")
    rated = stacked.withColumn("cancellation_rate_pct", rate_pct("cancelled_lines", "lines")).withColumn(
        "_overall", rate_pct(F.sum("cancelled_lines").over(per_attribute), F.sum("lines").over(per_attribute)))
    return rated.select(
        "attribute", "value", "lines", "cancelled_lines", "cancellation_rate_pct",
        F.when(F.col("_overall") != 0, F.col("cancellation_rate_pct") / F.col("_overall")).alias("lift"),
    )


# Calendar ---------------------------------------------------------------


def _monthly(star: Star) -> DataFrame:
    return grouped_report(
        _lines(star, "date"), _dims(star, "date"), [by("date", "year_num", "month_num")],
        [_count("lines"), distinct_orders(), money_sum("line_revenue", "net_revenue"),
         _count_flag("is_cancelled", "_cancelled")],
    )


def monthly_sales_trend(star: Star) -> DataFrame:
    """Monthly lines, orders, net revenue, cancellation rate and change against the previous month."""
    months = _monthly(star).withColumn("_index", F.col("year_num") * 12 + F.col("month_num") - 1)
    prev = months.select((F.col("_index") + 1).alias("_index"), F.col("net_revenue").alias("_prev"))
    joined = months.join(prev, "_index", "left")
    change = F.when(
        F.col("_prev").isNotNull() & (F.col("_prev") != 0),
        F.lit(100.0) * (F.col("net_revenue") - F.col("_prev")).cast("double") / F.col("_prev").cast("double"),
    )
    return joined.select("year_num", "month_num", "lines", "orders", "net_revenue",
                         rate_pct("_cancelled", "lines").alias("cancellation_rate_pct"), change.alias("net_change_pct"))


def sales_rollup_by_calendar(star: Star) -> DataFrame:
    """Net revenue, lines and distinct orders at month, quarter, year and grand-total level."""
    date = star.dim_date
    lines = _lines(star, "date").join(
        sized_broadcast(date.df.select("date_key", "year_num", "quarter_num", "month_num"), date.rows), "date_key"
    )
    rolled = lines.rollup("year_num", "quarter_num", "month_num").agg(
        F.grouping_id().alias("_level"), _count("lines"), distinct_orders(), money_sum("line_revenue", "net_revenue")
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("month")).when(F.col("_level") == 1, F.lit("quarter"))
        .when(F.col("_level") == 3, F.lit("year")).otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "year_num", "quarter_num", "month_num", "lines", "orders", "net_revenue")


def daily_revenue(star: Star) -> DataFrame:
    """Fact lines and net revenue per sale date."""
    date = star.dim_date
    per_key = _lines(star, "date").groupBy("date_key").agg(_count("lines"), money_sum("line_revenue", "net_revenue"))
    return per_key.join(sized_broadcast(date.df.select("date_key", "full_date"), date.rows), "date_key").select(
        "full_date", "lines", "net_revenue"
    )


def daily_revenue_running_total(star: Star) -> DataFrame:
    """Daily net revenue with its running total over time.

    One row per observed date, so the ordered window spans at most the
    calendar, not the fact.
    """
    running = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_revenue(star).withColumn(
        "running_net_revenue", F.sum("net_revenue").over(running).cast("decimal(22,2)")
    )


# Products and locations -------------------------------------------------


def _product_totals(star: Star) -> DataFrame:
    return _lines(star, "product").groupBy("product_key").agg(
        _count("lines"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        money_sum("line_revenue", "net_revenue"),
        F.coalesce(F.sum(F.when(F.col("is_successful") == 1, F.col("qty"))), F.lit(0)).cast("bigint").alias("units_sold"),
    )


def top_skus_by_net_revenue(star: Star, k: int = 20) -> DataFrame:
    """The ``k`` products earning the most net revenue; ties by lower product_key."""
    product = star.dim_product
    top = _product_totals(star).orderBy(F.desc("net_revenue"), F.asc("product_key")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("net_revenue"), F.asc("product_key"))))
    return ranked.join(product.df.select("product_key", "sku"), "product_key").select(
        F.col("rank").cast("int"), "product_key", "sku", "lines", "units", "net_revenue"
    ).orderBy("rank")


def unmatched_skus(star: Star) -> DataFrame:
    """Sold products with no product master row, with their fact lines and net revenue."""
    product = star.dim_product
    missing = product.df.filter(F.col("design_no").isNull()).select("product_key", "sku")
    totals = _product_totals(star)
    return missing.join(totals, "product_key", "left").select(
        "product_key", "sku", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("net_revenue", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("net_revenue"),
    )


def units_vs_stock(star: Star) -> DataFrame:
    """Units successfully sold against stock on hand for each enriched product."""
    from martstar.functions.parse import to_quantity

    product = star.dim_product
    enriched = product.df.filter(F.col("design_no").isNotNull()).select(
        "product_key", "sku", to_quantity("stock").alias("stock_units")
    )
    sold = _product_totals(star).select("product_key", "units_sold")
    joined = enriched.join(sold, "product_key", "left").withColumn(
        "units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint")
    )
    denominator = F.col("units_sold") + F.col("stock_units")
    return joined.select(
        "product_key", "sku", "units_sold", "stock_units",
        F.when(F.col("stock_units").isNotNull() & (denominator != 0),
               F.lit(100.0) * F.col("units_sold").cast("double") / denominator.cast("double")).alias("sell_through_pct"),
    )


def enriched_products(star: Star) -> DataFrame:
    """Products that the master enriched with a design number (empty counts)."""
    return star.dim_product.df.agg(F.count("design_no").cast("bigint").alias("enriched_products"))


def top_cities_per_state(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` delivery cities with most orders in each state; ties by the city's lowest fact_id."""
    location = star.dim_location
    state_key = match_key("ship_state")
    groups = location.df.select(
        "location_key",
        F.min("location_key").over(Window.partitionBy(state_key)).alias("_state"),
        F.min("location_key").over(Window.partitionBy(state_key, match_key("ship_city"))).alias("_city"),
    )
    lines = _lines(star, "location").join(sized_broadcast(groups, location.rows), "location_key")
    cities = lines.groupBy("_state", "_city").agg(
        distinct_orders(), F.min("fact_id").alias("_first"), F.min_by("location_key", "fact_id").alias("_spelled")
    )
    state_first = cities.groupBy("_state").agg(F.min_by("_spelled", "_first").alias("_state_spelled"))
    ranked = cities.withColumn(
        "rank", F.row_number().over(Window.partitionBy("_state").orderBy(F.desc("orders"), F.asc("_first")))
    ).filter(F.col("rank") <= k)
    spell = location.df.select("location_key", "ship_state", "ship_city")
    out = ranked.join(state_first, "_state").join(
        sized_broadcast(spell.select(F.col("location_key").alias("_state_spelled"), "ship_state"), location.rows),
        "_state_spelled",
    ).join(
        sized_broadcast(spell.select(F.col("location_key").alias("_spelled"), "ship_city"), location.rows), "_spelled"
    )
    return out.select("ship_state", "ship_city", "orders", F.col("rank").cast("int"))


# Orders -----------------------------------------------------------------


def order_summary(star: Star) -> DataFrame:
    """One row per order: lines, units, gross and net value, cancelled lines, date and outcome."""
    date = star.dim_date
    lines = _lines(star, "date").filter(F.col("order_id").isNotNull()).join(
        sized_broadcast(date.df.select("date_key", "full_date"), date.rows), "date_key"
    )
    orders = lines.groupBy("order_id").agg(
        _count("lines"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        money_sum("amount", "gross_amount"), money_sum("line_revenue", "net_revenue"),
        _count_flag("is_cancelled", "cancelled_lines"), F.min("full_date").alias("order_date"),
    )
    outcome = (
        F.when(F.col("cancelled_lines") == F.col("lines"), F.lit("cancelled"))
        .when(F.col("cancelled_lines") == 0, F.lit("kept")).otherwise(F.lit("partial"))
    )
    return orders.withColumn("outcome", outcome)


def partially_cancelled_orders(star: Star) -> DataFrame:
    """Orders with some but not all lines cancelled, with the value lost and kept."""
    lines = _lines(star).filter(F.col("order_id").isNotNull())
    orders = lines.groupBy("order_id").agg(
        _count("lines"), _count_flag("is_cancelled", "cancelled_lines"),
        money_sum(F.when(F.col("is_cancelled") == 1, F.col("amount")), "cancelled_amount"),
        money_sum("line_revenue", "net_revenue"),
    )
    return orders.filter((F.col("cancelled_lines") > 0) & (F.col("cancelled_lines") < F.col("lines")))


def category_pair_co_orders(star: Star) -> DataFrame:
    """Orders combining products of each pair of categories.

    Each order is reduced to its sorted set of category groups, bounded by the
    number of categories; orders are then counted per distinct set, and pairs
    are expanded per set rather than per order, so the expansion never grows
    with the number of orders or of lines in one order.
    """
    from martstar.operators.grouping import group_ids

    product = star.dim_product
    groups = group_ids(product, ["category"], "_cat")
    lines = _lines(star, "product").filter(F.col("order_id").isNotNull()).join(
        sized_broadcast(groups, product.rows), "product_key"
    )
    first_line = lines.groupBy("_cat").agg(F.min_by("product_key", "fact_id").alias("_spelled"))
    pairs_of_order = lines.select("order_id", "_cat").distinct()
    sets = pairs_of_order.groupBy("order_id").agg(F.array_sort(F.collect_set("_cat")).alias("_set"))
    counted = sets.filter(F.size("_set") > 1).groupBy("_set").agg(F.count(F.lit(1)).alias("_orders"))
    a = counted.select("_set", "_orders", F.posexplode("_set").alias("_ia", "_a"))
    ab = a.select("_orders", "_a", "_ia", F.posexplode("_set").alias("_ib", "_b")).filter(F.col("_ia") < F.col("_ib"))
    per_pair = ab.groupBy("_a", "_b").agg(F.sum("_orders").cast("bigint").alias("orders"))
    names = first_line.join(product.df.select(F.col("product_key").alias("_spelled"), "category"), "_spelled")
    na = names.select(F.col("_cat").alias("_a"), F.col("category").alias("_ca"))
    nb = names.select(F.col("_cat").alias("_b"), F.col("category").alias("_cb"))
    named = per_pair.join(sized_broadcast(na, product.rows), "_a").join(sized_broadcast(nb, product.rows), "_b")
    # pairs are ordered by lower-cased spelling; a NULL category sorts last
    ca, cb = F.col("_ca"), F.col("_cb")
    a_first = cb.isNull() | (ca.isNotNull() & (
        (F.lower(ca) < F.lower(cb)) | ((F.lower(ca) == F.lower(cb)) & (ca <= cb))))
    return named.select(
        F.when(a_first, F.col("_ca")).otherwise(F.col("_cb")).alias("category_a"),
        F.when(a_first, F.col("_cb")).otherwise(F.col("_ca")).alias("category_b"),
        "orders",
    )


# International wholesale ------------------------------------------------


def international_revenue_by_customer(star: Star) -> DataFrame:
    """Wholesale buyers ranked by gross invoiced amount, with pieces and lines.

    Buyers are compared trimmed, NULL read as empty, by the match rule; a
    trailing dot still makes a different buyer.
    """
    from martstar.functions.text import blank_if_null

    rows = star.international.select("raw_id", F.trim(blank_if_null("customer")).alias("customer"), "pcs",
                                     "gross_amount")
    exact = rows.groupBy("customer").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("pcs").alias("_pieces"), F.sum("gross_amount").alias("_gross"),
        F.min("raw_id").alias("_first"),
    )
    groups = exact.groupBy(match_key("customer").alias("_g")).agg(
        F.min_by("customer", "_first").alias("customer"), F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_pieces").cast("bigint").alias("pieces"), money_sum("_gross", "gross_amount"),
        F.min("_first").alias("_first"),
    )
    ranked = dense_rank_desc(groups, "gross_amount", ["_first"], "rank")
    return ranked.select("customer", "lines", "pieces", "gross_amount", "rank")


def combined_monthly_revenue(star: Star) -> DataFrame:
    """Domestic net and international gross revenue per calendar month, side by side."""
    date = star.dim_date
    domestic = _lines(star, "date").groupBy("date_key").agg(F.sum("line_revenue").alias("_net")).join(
        sized_broadcast(date.df.select("date_key", "year_num", "month_num"), date.rows), "date_key"
    ).groupBy("year_num", "month_num").agg(F.sum("_net").alias("_domestic"))
    wholesale = star.international.filter(F.col("sale_date").isNotNull()).groupBy(
        F.year("sale_date").cast("int").alias("year_num"), F.month("sale_date").cast("int").alias("month_num")
    ).agg(F.sum("gross_amount").alias("_international"))
    zero = F.lit(0).cast("decimal(22,2)")
    both = domestic.join(wholesale, ["year_num", "month_num"], "full_outer").select(
        "year_num", "month_num",
        F.coalesce(F.col("_domestic"), zero).cast("decimal(22,2)").alias("domestic_net"),
        F.coalesce(F.col("_international"), zero).cast("decimal(22,2)").alias("international_gross"),
    )
    return both.withColumn("total", (F.col("domestic_net") + F.col("international_gross")).cast("decimal(23,2)"))


# Approximate answers and samples ----------------------------------------


def approx_distinct_orders_by_state(star: Star) -> DataFrame:
    """Estimated distinct orders per delivery state group, from mergeable sketches."""
    from martstar.operators.sketches import approx_distinct

    return grouped_report(_lines(star, "location"), _dims(star, "location"), [by("location", "ship_state")],
                          [approx_distinct("order_id", "approx_orders")])


def approx_distinct_skus_by_month(star: Star) -> DataFrame:
    """Estimated distinct products sold per calendar month."""
    from martstar.operators.sketches import approx_distinct

    date = star.dim_date
    lines = _lines(star, "date", "product").join(
        sized_broadcast(date.df.select("date_key", "year_num", "month_num"), date.rows), "date_key")
    return lines.groupBy("year_num", "month_num").agg(approx_distinct("product_key", "approx_products"))


def approx_heavy_hitter_skus(star: Star, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all fact lines, with their line counts."""
    from martstar.operators.sketches import heavy_hitters

    product = star.dim_product
    hot = heavy_hitters(_lines(star, "product"), "product_key", share)
    return hot.join(product.df.select("product_key", "sku"), "product_key").select("product_key", "sku", "est_lines")


def approx_order_value_quantiles(star: Star, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of order net value per fulfilment group of each order's first line."""
    from martstar.operators.grouping import with_group_ids
    from martstar.operators.sketches import approx_quantiles

    channel = star.dim_channel
    dims = {"channel": channel}
    grouping = by("channel", "fulfilment")
    lines = with_group_ids(_lines(star, "channel"), dims, [grouping])
    spelled = lines.groupBy(grouping.gid).agg(F.min_by("channel_key", "fact_id").alias("_sk"))
    orders = lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min_by(grouping.gid, "fact_id").alias(grouping.gid), money_sum("line_revenue", "net_revenue"))
    qs = orders.groupBy(grouping.gid).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        approx_quantiles("net_revenue", list(probabilities)).alias("_q"))
    names = dict(zip(probabilities, ("p50", "p90", "p99")))
    out = qs.join(spelled, grouping.gid).join(
        sized_broadcast(channel.df.select(F.col("channel_key").alias("_sk"), "fulfilment"), channel.rows), "_sk")
    return out.select("fulfilment", "orders", *[
        F.col("_q")[i].cast("decimal(22,2)").alias(names[p]) for i, p in enumerate(probabilities)])


def sampled_line_audit(star: Star, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A repeatable ``fraction`` sample of fact lines for manual audit."""
    from martstar.operators.sketches import hash_sample

    return hash_sample(_lines(star), "fact_id", fraction, seed).select("fact_id", "order_state", "amount",
                                                                       "line_revenue")


def product_reference_components(star: Star) -> DataFrame:
    """Families of SKU spellings linked through shared listing codes (asin)."""
    from martstar.functions.text import is_present
    from martstar.operators.components import components_by_value

    sold = star.staged_sales.filter(is_present("sku")).select("raw_id", "sku", "asin")
    exact = sold.groupBy("sku").agg(F.min("raw_id").alias("_first"))
    nodes = exact.groupBy(match_key("sku").alias("_g")).agg(
        F.min_by("sku", "_first").alias("sku"), F.min("_first").alias("first_raw_id"))
    node_of = exact.withColumn("_g", match_key("sku")).join(nodes.select("_g", "first_raw_id"), "_g").select(
        "sku", "first_raw_id")
    listed = sold.select("sku", F.when(is_present("asin"), F.col("asin")).alias("value")).distinct()
    links = listed.join(node_of, "sku").select(F.col("first_raw_id").alias("node"), "value")
    labels = components_by_value(links, "node", "value", "component_id")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return nodes.join(labels.withColumnRenamed("node", "first_raw_id"), "first_raw_id").join(
        sizes, "component_id").select("sku", "first_raw_id", "component_id", "component_size")


# Models -----------------------------------------------------------------


def _priced_products(star: Star) -> DataFrame:
    """Category, size and usual price of each product member, named with a leading underscore.

    The usual price is the mean over all priced fact lines of the product. They are summed per exact SKU first, so only
    spellings meet their member.
    """
    priced = star.clean.filter(fx.fact_line_filter() & (F.col("amount") > 0)).groupBy(F.col("sku").alias("_s0")).agg(
        F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_lines"))
    usual = (F.sum("_amount") / F.sum("_lines")).cast("decimal(16,6)").cast("double").alias("_usual_price")
    prices = priced.join(star.dim_product.spellings, "_s0").groupBy("product_key").agg(usual)
    return star.dim_product.df.select("product_key", F.col("category").alias("_category"), F.col("size").alias("_size")).join(
        prices, "product_key", "left")


def _attribute_lines(star: Star) -> DataFrame:
    """Fact lines with the attributes of their members and the usual price of their product, stored for repeated reading.

    Lines get the product's columns together with its key, so they are shuffled once at most.
    """
    shared_folder(star.staged_sales.sparkSession)
    products = _priced_products(star).checkpoint()
    lines = star.fact_lines(("channel", "product", "location"), carried={"product": products})
    if "_usual_price" not in lines.columns:
        lines = lines.join(sized_broadcast(products, star.dim_product.rows), "product_key")
    lines = lines.select("fact_id", "channel_key", "location_key", "is_cancelled", F.col("_category").alias("category"),
                         F.col("_size").alias("size"), F.col("_usual_price").alias("usual_price")).checkpoint()
    for name, attrs in (("channel", ["fulfilment", "sales_channel", "b2b"]), ("location", ["ship_state"])):
        dim = star.dimension(name)
        lines = lines.join(sized_broadcast(dim.df.select(dim.key, *attrs), dim.rows), dim.key)
    return lines


def cancellation_risk_model(star: Star) -> DataFrame:
    """Per fact line: the modelled cancellation probability, trained on a hashed 80% of lines."""
    from martstar.operators.models import cancellation_risk

    scored, _ = cancellation_risk(_attribute_lines(star))
    return scored


def cancellation_risk_auc(star: Star) -> float:
    from martstar.operators.models import cancellation_risk

    return cancellation_risk(_attribute_lines(star))[1]


def customer_segments(star: Star) -> DataFrame:
    """K-means segments of wholesale buyers by volume, line value and size mix."""
    from martstar.operators.models import buyer_segments

    return buyer_segments(star.international)


def daily_units_forecast(star: Star, horizon: int = 28) -> DataFrame:
    """Daily units per product category for ``horizon`` days after the history ends."""
    from martstar.operators.grouping import group_ids
    from martstar.operators.models import units_forecast

    product, date = star.dim_product, star.dim_date
    groups = group_ids(product, ["category"], "group_id")
    lines = _lines(star, "date", "product").join(sized_broadcast(groups, product.rows), "product_key")
    daily = lines.groupBy("group_id", "date_key").agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("units"))
    daily = daily.join(sized_broadcast(date.df.select("date_key", "full_date"), date.rows), "date_key")
    spelled = lines.groupBy("group_id").agg(F.min_by("product_key", "fact_id").alias("_sk"))
    names = spelled.join(product.df.select(F.col("product_key").alias("_sk"), "category"), "_sk")
    forecast = units_forecast(daily.select("group_id", "full_date", "units"), horizon)
    return forecast.join(names.select("group_id", "category"), "group_id").select(
        "category", "forecast_date", "forecast_units")
