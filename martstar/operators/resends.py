"""Order lines that the export reports more than once.

Reports of one order line agree in every text field but the two statuses. They
are linked by a digest of those fields, so wide rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions.text import blank_if_null, folded_match_key, is_present
from martstar.operators.neighbours import BLOCK_ROWS, block_window, in_blocks
from martstar.session import shared_folder
from martstar.sources.layouts import SALES

STATUS_COLUMNS = ("status", "courier_status")


def line_digest(without: Sequence[str] = STATUS_COLUMNS) -> Column:
    """128 bits that two staged sales lines share if all text fields but those of ``without`` are exactly equal.

    Every text is led by its length, and NULL is written without one, so neither NULL and empty nor texts that
    meet at another place can be mistaken for each other.
    """
    fields = [F.col(c) for c in SALES.text_columns if c not in without]
    written = [F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]
    return F.unhex(F.md5(F.concat(*written)))


def order_line() -> Column:
    """What tells order lines apart: ``line_digest``, or the staged line's own id if it has no order."""
    alone = F.encode(F.concat(F.lit("without an order "), F.col("raw_id").cast("string")), "UTF-8")
    return F.when(is_present("order_id"), line_digest()).otherwise(alone)


def repeated_status_lines(staged: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Reports of an order line whose status differs from the line's report before it.

    Digests are computed once and kept with the few columns needed. Lines with one status only, such as verbatim
    repeats, are left out by an aggregation, however many they are; the others are sorted by line and id in
    overlapping blocks.
    """
    shared_folder(staged.sparkSession)
    lines = staged.filter(is_present("order_id")).select(
        "raw_id", "order_id", "sku", "status", line_digest().alias("_line")).checkpoint(eager=True)
    status = F.xxhash64(blank_if_null("status"))
    changing = lines.groupBy("_line").agg(F.min(status).alias("_low"), F.max(status).alias("_high")).filter("_low < _high")
    placed = in_blocks(lines.join(changing.select("_line"), "_line", "left_semi"), ["_line", "raw_id"], 1, block_rows)
    before = placed.withColumn("_before", F.lag(F.struct("_line", "raw_id", "status")).over(block_window())).filter("_own")
    changed = (F.col("_before._line") == F.col("_line")) & (folded_match_key("_before.status") != folded_match_key("status"))
    return before.filter(changed).select(
        "raw_id", F.col("_before.raw_id").alias("previous_raw_id"), "order_id", "sku",
        F.col("_before.status").alias("previous_status"), "status", (F.col("raw_id") - F.col("_before.raw_id")).alias("id_gap"))
