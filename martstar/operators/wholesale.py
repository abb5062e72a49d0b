"""The wholesale fact: invoice lines of foreign buyers on the date and product dimensions of the sales star.

Not every wholesale date or product occurs in domestic sales, so those two keys
may be NULL; the shared dimensions gain no members. Buyers have a dimension of
their own, in which every line has a member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions.text import blank_if_null, is_present, match_key
from martstar.operators.clean import clean_international
from martstar.operators.dimensions import Dimension
from martstar.operators.facts import lookup_key, sized_broadcast

WHOLESALE_COLUMNS = ("wholesale_id", "date_key", "product_key", "customer_key", "sku", "pcs", "rate", "gross_amount")


def has_sku_form(column: str) -> Column:
    """Three or more parts joined by ``-``, none of them empty, surrounding spaces aside; false for NULL."""
    return F.coalesce(F.trim(F.col(column)).rlike(r"\A[^-]+(-[^-]+){2,}\z"), F.lit(False))


def is_shifted() -> Column:
    """A wholesale row whose fields moved by one, so that the SKU stands in ``style`` and the size in ``sku``."""
    return has_sku_form("style") & ~has_sku_form("sku")


def shifted_rows(staged: DataFrame) -> DataFrame:
    """Shifted wholesale rows as staged, with the repaired style, SKU and size."""
    sku = F.trim("style")
    return staged.filter(is_shifted()).select("raw_id", "style", "sku", "size", F.substring_index(sku, "-", 1).alias("repaired_style"),
                                              sku.alias("repaired_sku"), F.trim("sku").alias("repaired_size"))


def repaired_lines(staged: DataFrame) -> DataFrame:
    """Typed wholesale lines in which shifted rows have their SKU back."""
    return clean_international(staged.withColumn("sku", F.when(is_shifted(), F.trim("style")).otherwise(F.col("sku"))))


def build_fact_wholesale(lines: DataFrame, date: Dimension, product: Dimension, customer: Dimension) -> DataFrame:
    """One row per wholesale line with its keys; a key is NULL where the date or product has no member.

    SKUs are compared by the match rule once per distinct text, and lines then join on the exact text.
    """
    products = product.df.select("product_key", match_key("sku").alias("_m"))
    known = lines.filter(is_present("sku")).select("sku").distinct().withColumn("_m", match_key("sku")).join(
        sized_broadcast(products, product.rows), "_m").drop("_m")
    dates = date.df.select("date_key", F.col("full_date").alias("sale_date"))
    keyed = lookup_key(lines.withColumn("customer", F.trim(blank_if_null("customer"))), customer)
    keyed = keyed.join(known, "sku", "left").join(sized_broadcast(dates, date.rows), "sale_date", "left")
    return keyed.withColumnRenamed("raw_id", "wholesale_id").select(*WHOLESALE_COLUMNS)


def gaps(fact: DataFrame) -> DataFrame:
    """How many wholesale lines, and how much money, have no date or no product member."""
    figures = [fact.filter(F.col(key).isNull()).agg(F.count("*").alias("lines"), F.sum("gross_amount").alias("gross_amount")).select(
        F.lit(key).alias("missing_key"), "*") for key in ("date_key", "product_key")]
    return figures[0].union(figures[1])
