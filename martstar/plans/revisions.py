"""How published figures were revised by late files, late orders and changed statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martstar.functions.parse import MONEY_TYPE
from martstar.operators.grouping import rate_pct
from martstar.operators.landings import with_arrival
from martstar.operators.resends import order_line
from martstar.plans.star import Star

FIGURES = ("lines", "orders", "cancelled_lines", "net_revenue")


def sales_as_reported(star: Star, landings: DataFrame) -> DataFrame:
    """What the report of each month in which lines arrived said about every month of sale.

    A report knows the lines that arrived before its month's end, and those of unknown arrival. It counts each order
    line once, at its latest known status. Lines are reduced to what they change in the month they arrive in, so no
    line is counted anew for every report; reports are running sums of those changes.
    """
    lines = star.lines_carrying((), _line=order_line()).select(
        "fact_id", "_line", "order_id", F.trunc("sale_date", "month").alias("_sold"), "is_cancelled", "line_revenue")
    # of the reports of a line that arrive in one month, only the latest can matter
    status = F.struct("fact_id", F.col("is_cancelled").cast("bigint").alias("cancelled"),
                      F.coalesce("line_revenue", F.lit(0).cast(MONEY_TYPE)).alias("revenue"))
    monthly = with_arrival(lines, landings, "fact_id").groupBy("_line", "order_id", "_sold", F.trunc("landed_at", "month").alias("_month")).agg(
        F.max(status).alias("_status"))
    in_order = F.asc_nulls_first("_month")
    line = Window.partitionBy("_line").orderBy(in_order)
    known = monthly.withColumn("_now", F.max("_status").over(line)).withColumn("_before", F.lag("_now").over(line))
    by_order = known.groupBy("order_id", "_sold", "_month").agg(
        F.count_if(F.col("_before").isNull()).alias("lines"),
        F.sum(F.col("_now.cancelled") - F.coalesce("_before.cancelled", F.lit(0))).alias("cancelled_lines"),
        F.sum(F.col("_now.revenue") - F.coalesce("_before.revenue", F.lit(0).cast(MONEY_TYPE))).alias("net_revenue"))
    # an order counts from its first line on
    first = F.row_number().over(Window.partitionBy("order_id", "_sold").orderBy(in_order)) == 1
    changes = by_order.withColumn("orders", (first & F.col("order_id").isNotNull()).cast("bigint")).groupBy("_sold", "_month").agg(
        *[F.sum(c).alias(c) for c in FIGURES]).checkpoint()

    # from here on there is a row per month of sale and month of arrival
    sold = Window.partitionBy("_sold").orderBy(in_order)
    sums = changes.select("_sold", "_month", F.lead("_month").over(sold).alias("_until"), *[F.sum(c).over(sold).alias(c) for c in FIGURES])
    months = sorted(r[0] for r in changes.filter("_month is not null").select("_month").distinct().collect())
    said = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda month: (
        F.coalesce(month >= F.col("_month"), F.lit(True)) & F.coalesce(month < F.col("_until"), F.lit(True))))
    reports = sums.select(F.explode(said).alias("report_month"), "_sold", *FIGURES).withColumn(
        "net_revenue", F.col("net_revenue").cast("decimal(22,2)"))
    before = F.lag("net_revenue").over(Window.partitionBy("_sold").orderBy("report_month"))
    return reports.select(
        "report_month", F.year("_sold").alias("year_num"), F.month("_sold").alias("month_num"), "lines", "orders", "net_revenue",
        rate_pct("cancelled_lines", "lines").alias("cancellation_rate_pct"),
        (F.col("net_revenue") - before).cast("decimal(22,2)").alias("net_revision"))
