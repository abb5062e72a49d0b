"""Cleaning staged exports into typed rows.

Cleaning is one narrow projection: no row is dropped, merged or reordered, so
it pipelines into the scan inside a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import status as st
from martstar.functions.parse import number_text_kind, parse_sale_date, plain_amount, repair_date, to_money, to_quantity

# text columns of the staged sales table carried unchanged into the clean table
CARRIED_SALES_COLUMNS = (
    "order_id", "sku", "style", "category", "size",
)
CARRIED_CONTEXT_COLUMNS = (
    "status", "fulfilment", "sales_channel", "courier_status", "ship_city", "ship_state",
    "ship_country", "b2b", "fulfilled_by",
)

CLEAN_SALES_COLUMNS = (
    "sales_id", "order_id", "sale_date", "sku", "style", "category", "size", "qty", "amount", "status",
    "fulfilment", "sales_channel", "courier_status", "ship_city", "ship_state", "ship_country", "b2b",
    "fulfilled_by", "is_cancelled", "line_revenue", "is_returned", "is_successful",
)


def clean_sales(staged: DataFrame, on_bad: str = "coerce", **carried: Column) -> DataFrame:
    """Typed sales lines with flags and net line revenue, one per staged line; ``sales_id`` = ``raw_id``.

    ``carried`` adds columns computed from the staged line.
    """
    cancelled = st.is_cancelled("status")
    amount = to_money("amount", on_bad)
    typed = staged.select(
        F.col("raw_id").alias("sales_id"),
        F.col("order_id"),
        parse_sale_date("date_text").alias("sale_date"),
        *[F.col(c) for c in CARRIED_SALES_COLUMNS[1:]],
        to_quantity("qty", on_bad).alias("qty"),
        amount.alias("amount"),
        *[F.col(c) for c in CARRIED_CONTEXT_COLUMNS],
        cancelled.alias("is_cancelled"),
        st.line_revenue(cancelled, amount).alias("line_revenue"),
        st.is_returned("status").alias("is_returned"),
        st.is_successful("status").alias("is_successful"),
        *[column.alias(name) for name, column in carried.items()],
    )
    return typed.select(*CLEAN_SALES_COLUMNS, *carried)


def trimmed(staged: DataFrame) -> DataFrame:
    """Staged rows without spaces around their texts."""
    return staged.select(*[F.trim(name).alias(name) if kind == "string" else F.col(name) for name, kind in staged.dtypes])


def repaired_sales(staged: DataFrame) -> DataFrame:
    """Clean lines as in ``clean_sales``, from texts without surrounding spaces, dates in other layouts and whole amounts."""
    texts = trimmed(staged).withColumn("amount", plain_amount("amount"))
    lines = clean_sales(texts, _repaired=repair_date("date_text"))
    return lines.withColumn("sale_date", F.coalesce("sale_date", "_repaired")).drop("_repaired")


def repaired_values(staged: DataFrame) -> DataFrame:
    """Every date and amount that ``repaired_sales`` reads differently, with its former text and its value now."""
    date, amount = repair_date("date_text"), to_money(plain_amount(F.trim("amount")))
    changed = F.array(
        F.when(parse_sale_date("date_text").isNull() & date.isNotNull(), F.struct(
            F.lit("sale_date").alias("column_name"), F.col("date_text").alias("former_text"), date.cast("string").alias("value"))),
        F.when(~to_money("amount").eqNullSafe(amount), F.struct(
            F.lit("amount").alias("column_name"), F.col("amount").alias("former_text"), amount.cast("string").alias("value"))))
    return staged.select(F.col("raw_id").alias("sales_id"), F.inline(F.filter(changed, lambda value: value.isNotNull())))


def coerced_values(staged: DataFrame) -> DataFrame:
    """Quantity and amount texts the number rule had to repair, counted by kind.

    Six rows, (column_name, kind) for qty and amount and kinds empty, partial
    and none; clean numbers and NULL are not counted. One scan, one aggregate.
    """
    kinds = ("empty", "partial", "none")
    qty_kind = number_text_kind("qty", integer=True)
    amount_kind = number_text_kind("amount", integer=False)
    aggs = []
    for column, kind_col in (("qty", qty_kind), ("amount", amount_kind)):
        for kind in kinds:
            aggs.append(F.count_if(kind_col == F.lit(kind)).alias(f"{column}|{kind}"))
    wide = staged.agg(*aggs)
    pairs = ", ".join(f"'{name.split('|')[0]}', '{name.split('|')[1]}', `{name}`" for name in wide.columns)
    return wide.selectExpr(f"stack({len(wide.columns)}, {pairs}) as (column_name, kind, value_count)").select(
        "column_name", "kind", F.col("value_count").cast("bigint")
    )


def clean_international(staged: DataFrame, on_bad: str = "coerce") -> DataFrame:
    """Typed wholesale lines: repeated header lines dropped, dates and numbers typed.

    A header line is one whose ``pcs`` field, trimmed, reads ``PCS`` in any
    case. Shifted rows are typed as they are and repeats are kept.
    """
    return staged.filter(~is_header_line()).select(
        "raw_id",
        parse_sale_date("date_text").alias("sale_date"),
        "customer", "sku", "style", "size",
        to_quantity("pcs", on_bad).alias("pcs"),
        to_money("rate", on_bad).alias("rate"),
        to_money("gross_amount", on_bad).alias("gross_amount"),
    )


def is_header_line():
    """A staged wholesale row that repeats the export's header line; never NULL."""
    return F.coalesce(F.upper(F.trim(F.col("pcs"))) == F.lit("PCS"), F.lit(False))


def repaired_dates(sales: DataFrame, international: DataFrame) -> DataFrame:
    """Lines of both staged sales exports whose date text breaks the date rule, with the date it means, if any."""
    exports = {"sales": sales, "international": international.filter(~is_header_line())}
    found = [rows.filter(parse_sale_date("date_text").isNull()).select(
        F.lit(source).alias("source"), "raw_id", "date_text", repair_date("date_text").alias("repaired_date"))
        for source, rows in exports.items()]
    return found[0].unionByName(found[1])
