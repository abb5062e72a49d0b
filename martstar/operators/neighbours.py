"""Looking at a row's neighbours in a global order, without a window over all rows in one task.

Rows are numbered in parallel and cut into blocks of consecutive numbers. Each
block also gets copies of the last rows of the block before it and the first
rows of the one after it, so a window over one block sees every neighbour that
its own rows need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martstar.functions.text import is_present
from martstar.operators.keys import number_rows

#: Rows of a block; each is sorted in one task.
BLOCK_ROWS = 1 << 16


def block_window() -> WindowSpec:
    """A window over one block in the global order."""
    return Window.partitionBy("_block").orderBy("_position")


def in_blocks(df: DataFrame, order_by: Sequence[str], reach: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` in blocks that overlap by ``reach`` rows on both sides.

    ``order_by`` must identify rows. Adds ``_position`` (1..N in that order), ``_block``, and ``_own``, true on the
    one copy of each row that lies in its own block. Use windows on ``block_window()``, then keep own rows.
    """
    place = F.col("_position") - 1
    low, high = (F.floor((place + by) / block_rows) for by in (-reach, reach))
    blocks = number_rows(df, order_by, "_position").withColumn("_block", F.explode(F.sequence(F.greatest(low, F.lit(0)), high)))
    return blocks.withColumn("_own", F.floor(place / block_rows) == F.col("_block"))


def late_orders(clean: DataFrame, reach: int = 10, least_gap: int = 3, most_gap: int = 365,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Orders dated well before their neighbours in export order, with the gap in days.

    An order stands where its first line does. It is compared with the middle date of the ``reach`` orders on
    each side of it, the earlier one of two middle dates. Larger gaps than ``most_gap`` are mistyped years.
    """
    dated = clean.filter(F.col("sale_date").isNotNull() & is_present("order_id"))
    orders = dated.groupBy("order_id").agg(F.min("sales_id").alias("first_raw_id"),
                                           F.min_by("sale_date", "sales_id").alias("order_date"))
    sides = ((-reach, -1), (1, reach))
    dates = F.array_sort(F.concat(*[F.collect_list("order_date").over(block_window().rowsBetween(*side)) for side in sides]))
    placed = in_blocks(orders, ["first_raw_id"], reach, block_rows).withColumn("_dates", dates).filter("_own")
    middle = F.get("_dates", F.floor((F.size("_dates") - 1) / 2).cast("int"))
    compared = placed.withColumn("neighbour_date", middle).withColumn("gap_days", F.datediff("neighbour_date", "order_date"))
    return compared.filter(F.col("gap_days").between(least_gap, most_gap)).select(
        "order_id", "first_raw_id", "order_date", "neighbour_date", "gap_days")
