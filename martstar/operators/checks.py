"""Integrity checks that return the offending rows, so an empty result means the check passed.

Parquet tables cannot enforce keys, so the warehouse's primary, unique and
foreign keys and its declared text widths are checked as queries: duplicate
or NULL keys by aggregation, missing dimension rows by left anti joins, and
oversize texts by one pass over each staged table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions.text import match_key
from martstar.operators.dimensions import SOURCE_COLUMN, Dimension
from martstar.operators.facts import orphans, sized_broadcast
from martstar.operators.frames import one_row, stack
from martstar.sources.layouts import Layout


def key_violations(df: DataFrame, table: str, key: str, allow_null: bool = False,
                   collated: bool = False) -> DataFrame:
    """Values of ``key`` that occur more than once (or are NULL, for a primary key)."""
    if collated:
        exact = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        grouped = exact.groupBy(match_key(key).alias("_g")).agg(
            F.min(key).alias("_value"), F.sum("_n").cast("bigint").alias("occurrences")
        )
    else:
        grouped = df.groupBy(F.col(key).alias("_value")).agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    bad = F.col("occurrences") > 1
    if not allow_null:
        bad = bad | F.col("_value").isNull()
    return grouped.filter(bad).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_name"),
        F.coalesce(F.col("_value").cast("string"), F.lit("NULL")).alias("key_value"), "occurrences",
    )


def dimension_key_violations(dim: Dimension) -> DataFrame:
    """Duplicate or NULL surrogate keys of a dimension, and duplicate dates or SKUs."""
    parts = [key_violations(dim.df, dim.spec.name, dim.key)]
    if dim.spec.name == "dim_date":
        parts.append(key_violations(dim.df, "dim_date", "full_date", allow_null=True))
    if dim.spec.name == "dim_product":
        parts.append(key_violations(dim.df, "dim_product", "sku", allow_null=True, collated=True))
    return stack(parts)


def unique_violations(dims: Iterable[Dimension], fact: DataFrame) -> DataFrame:
    """Every key constraint of the star: dimension and fact keys, unique dates and SKUs."""
    parts = [dimension_key_violations(dim) for dim in dims]
    parts.append(key_violations(fact, "fact_sales", "fact_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(fact: DataFrame, dims: Iterable[Dimension]) -> DataFrame:
    """Fact rows whose non-NULL dimension key has no row in that dimension."""
    parts = []
    for dim in dims:
        keys = sized_broadcast(dim.df.select(dim.key), dim.rows)
        missing = fact.filter(F.col(dim.key).isNotNull()).join(keys, dim.key, "left_anti")
        label = dim.spec.name.removeprefix("dim_")
        parts.append(missing.select(F.lit(label).alias("dimension"), "fact_id", F.col(dim.key).alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def width_violations(staged: DataFrame, layout: Layout) -> DataFrame:
    """Staged values longer (in characters) than their declared width; NULL never violates."""
    checks = [
        F.when(F.char_length(F.col(c)) > F.lit(w), F.struct(F.lit(c).alias("column_name"),
                                                             F.char_length(F.col(c)).alias("value_length")))
        for c, w in layout.widths.items() if w is not None
    ]
    found = staged.select("raw_id", F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_over"))
    found = found.filter(F.size("_over") > 0)
    return found.select("raw_id", F.explode("_over").alias("_v")).select(
        F.lit(layout.table).alias("table_name"), "_v.column_name", "raw_id",
        F.col("_v.value_length").cast("int").alias("value_length"),
    )


def dimension_mismatches(clean: DataFrame, dims: dict[str, Dimension]) -> DataFrame:
    """Clean lines with no member in each dimension, by that dimension's match rule.

    Lines are counted per exact spelling first, so only spellings meet the dimension.
    """
    def spelled(dim: Dimension) -> DataFrame:
        return clean.groupBy(*[SOURCE_COLUMN.get(part, part) for part in dim.spec.natural_key]).agg(F.count(F.lit(1)).alias("_lines"))

    parts = [
        orphans(spelled(dims[name]), dims[name]).agg(F.coalesce(F.sum("_lines"), F.lit(0).cast("bigint")).alias("mismatched_lines"))
        .select(F.lit(name).alias("dimension"), "mismatched_lines")
        for name in ("date", "product", "location", "channel")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_revenue(clean: DataFrame, fact: DataFrame, rejected: DataFrame) -> DataFrame:
    """Money from clean lines against fact plus rejected lines, for amount and line_revenue."""
    zero = F.lit(0).cast("decimal(22,2)")

    def totals(df: DataFrame, suffix: str) -> DataFrame:
        return df.agg(*[F.coalesce(F.sum(m), zero).cast("decimal(22,2)").alias(f"{m}|{suffix}")
                        for m in ("amount", "line_revenue")])

    wide = one_row(totals(clean, "clean"), totals(fact, "fact"), totals(rejected, "rejected"))
    rows = []
    for m in ("amount", "line_revenue"):
        c, f, r = F.col(f"`{m}|clean`"), F.col(f"`{m}|fact`"), F.col(f"`{m}|rejected`")
        rows.append(wide.select(F.lit(m).alias("measure"), c.alias("clean_total"), f.alias("fact_total"),
                                r.alias("rejected_total"), (c - f - r).cast("decimal(22,2)").alias("difference")))
    return rows[0].unionByName(rows[1])


def reconcile_handoffs(export_rows: DataFrame, staged: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts in and out of each handoff: extract, transform and load."""
    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))

    counts = one_row(n(export_rows, "e"), n(staged, "s"), n(clean, "c"), n(fact, "f"))
    rows = [
        counts.select(F.lit(h).alias("handoff"), F.col(a).alias("rows_in"), F.col(b).alias("rows_out"),
                      (F.col(a) - F.col(b)).alias("difference"))
        for h, a, b in (("extract", "e", "s"), ("transform", "s", "c"), ("load", "c", "f"))
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
