"""Profiles of the staged exports, run before cleaning to show what cleaning will meet.

Wherever text is compared by the match rule, rows are first reduced on the
exact strings with a hash aggregate (partial aggregation collapses hot
values map-side) and only the distinct spellings go through the sort-based
collated grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions.text import PRINTABLE_ASCII, blank_if_null, is_missing, match_key
from martstar.operators.facts import dealt
from martstar.operators.frames import exact_values, one_row, stack
from martstar.operators.resends import line_digest


def status_distribution(staged: DataFrame) -> DataFrame:
    """Staged lines per status group, most frequent first; NULL and empty are groups of their own."""
    exact = staged.groupBy("status").agg(F.count(F.lit(1)).alias("_n"), F.min("raw_id").alias("_first"))
    groups = exact.groupBy(match_key("status").alias("_g")).agg(
        F.min_by("status", "_first").alias("status"), F.sum("_n").cast("bigint").alias("line_count")
    )
    return groups.select("status", "line_count").orderBy(F.desc("line_count"), F.asc_nulls_last("status"))


def duplicate_profile(staged: DataFrame) -> DataFrame:
    """total_rows, distinct order-and-SKU lines (order_id || '-' || sku by the match rule), and the difference.

    A NULL order or SKU gives no joined value, so such rows count as duplicates. Nearly all lines are printable ASCII,
    for which lower-case texts tell the same and are counted by hash; only the others are grouped by collation.
    As they are nearly all distinct, no task could combine them before the shuffle: they are dealt by their number.
    """
    lines = staged.select(F.concat(F.col("order_id"), F.lit("-"), F.col("sku")).alias("_line")).filter(F.col("_line").isNotNull())
    ascii_lines = lines.filter(F.col("_line").rlike(PRINTABLE_ASCII)).select(F.lower("_line").alias("_line"))
    plain = exact_values(dealt(ascii_lines, ["_line"], staged.count()), "_line")
    other = exact_values(lines.filter(~F.col("_line").rlike(PRINTABLE_ASCII)), "_line").select(match_key("_line").alias("_g")).distinct()
    both = plain.select(match_key("_line").alias("_g")).join(other, "_g", "left_semi")
    counts = [part.agg((F.count(F.lit(1)) * sign).alias("_n")) for part, sign in ((plain, 1), (other, 1), (both, -1))]
    unique = stack(counts).agg(F.sum("_n").cast("bigint").alias("unique_order_lines"))
    total = staged.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))
    return one_row(total, unique).select(
        "total_rows", "unique_order_lines", (F.col("total_rows") - F.col("unique_order_lines")).alias("duplicate_rows")
    )


def missing_values(staged: DataFrame) -> DataFrame:
    """Staged lines with a missing amount, date or SKU (NULL or exactly empty)."""
    return staged.agg(
        F.count_if(is_missing("amount")).cast("bigint").alias("missing_amounts"),
        F.count_if(is_missing("date_text")).cast("bigint").alias("missing_dates"),
        F.count_if(is_missing("sku")).cast("bigint").alias("missing_skus"),
    )


def _sku_members(df: DataFrame) -> DataFrame:
    exact = exact_values(df.filter(F.col("sku").isNotNull()), "sku")
    return exact.select(match_key("sku").alias("_g")).distinct()


def distinct_skus(staged: DataFrame) -> DataFrame:
    """Distinct sold SKUs by the match rule; empty counts as one, NULL does not."""
    return _sku_members(staged).agg(F.count(F.lit(1)).cast("bigint").alias("distinct_skus"))


def master_coverage(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct sold SKUs and how many of them the product master lists."""
    sold = _sku_members(staged)
    known = sold.join(_sku_members(master), "_g", "left_semi")
    return one_row(
        sold.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_skus")),
        known.agg(F.count(F.lit(1)).cast("bigint").alias("skus_in_master")),
    )


def exact_duplicate_lines(staged: DataFrame) -> DataFrame:
    """Groups of staged lines repeated verbatim in all text fields (ids ignored).

    Lines meet by a digest of those fields, so only it and the texts shown are shuffled.
    """
    groups = staged.groupBy(line_digest(without=()).alias("_line"), "order_id", "sku").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("raw_id").alias("first_raw_id")
    )
    return groups.filter(F.col("copies") >= 2).select("first_raw_id", "copies", "order_id", "sku")


def location_spelling_variants(clean: DataFrame) -> DataFrame:
    """Delivery cities written in several exact spellings that the match rule joins."""
    city = blank_if_null("ship_city").alias("ship_city")
    exact = clean.select("sales_id", city).groupBy("ship_city").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("sales_id").alias("_first")
    )
    groups = exact.groupBy(match_key("ship_city").alias("_g")).agg(
        F.min_by("ship_city", "_first").alias("ship_city"),
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )
    return groups.filter(F.col("spellings") >= 2).select("ship_city", "spellings", "lines")


def product_master_conflicts(master: DataFrame) -> DataFrame:
    """SKUs the master lists with more than one distinct (design_no, stock) pair."""
    listed = master.filter(F.col("sku").isNotNull())
    exact = listed.groupBy("sku", "design_no", "stock").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("raw_id").alias("_first")
    )
    pairs = exact.groupBy(match_key("sku").alias("_g"), "design_no", "stock").agg(
        F.sum("_rows").alias("_rows"), F.min("_first").alias("_first"), F.min_by("sku", "_first").alias("sku")
    )
    groups = pairs.groupBy("_g").agg(
        F.min_by("sku", "_first").alias("sku"),
        F.min("_first").alias("first_raw_id"),
        F.sum("_rows").cast("bigint").alias("master_rows"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
    )
    return groups.filter(F.col("variants") >= 2).select("sku", "first_raw_id", "master_rows", "variants")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the lowest raw_id."""
    return df.orderBy("raw_id").limit(n)


def staging_preview(sales: DataFrame, international: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` staged rows of each export in file order, to check the column mapping."""
    parts = []
    for name, df, position in (("raw_sales", sales, "index_no"), ("raw_international_sales", international, "row_no"),
                               ("raw_product_master", products, "row_no")):
        # the product master has no style column
        style = F.col("style") if "style" in df.columns else F.lit(None).cast("string").alias("style")
        parts.append(preview(df, n).select(F.lit(name).alias("table_name"), "raw_id",
                                           F.col(position).alias("position"), "sku", style))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_parse_preview(staged: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` date texts beside the dates the cleaning rule reads from them."""
    from martstar.functions.parse import parse_sale_date

    return preview(staged, n).select("raw_id", "date_text", parse_sale_date("date_text").alias("converted_date"))


def top_categories(clean: DataFrame, k: int = 10) -> DataFrame:
    """Categories by net line revenue over all clean lines, rounded to whole rupees, top ``k``."""
    exact = clean.groupBy("category").agg(F.sum("line_revenue").alias("_rev"), F.min("sales_id").alias("_first"))
    groups = exact.groupBy(match_key("category").alias("_g")).agg(
        F.min_by("category", "_first").alias("category"), F.sum("_rev").alias("_rev")
    )
    ranked = groups.select("category", F.round("_rev", 0).cast("decimal(22,0)").alias("revenue"))
    return ranked.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(F.lower("category"))).limit(k)


def unparsed_dates(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_if(F.col("sale_date").isNull()).cast("bigint").alias("unparsed_dates"))


def cancelled_split(clean: DataFrame) -> DataFrame:
    return clean.groupBy("is_cancelled").agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
