"""Dimension builders: members, spellings and surrogate keys.

A member is one value of a dimension's natural key under the match rule
(case and accents ignored, spaces kept). Each member is spelled as on its
lowest ``sales_id`` line and keyed 1..N in order of that id.

Grouping happens in two steps. The first aggregates the fact-sized input on
the exact strings with a hash aggregate, so partial aggregation collapses even
a SKU that carries a large share of all lines before anything is shuffled. The
second step groups the much smaller set of distinct spellings by the collated
key. Keys are then numbered in parallel (``operators.keys``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions.calendar import calendar_columns
from martstar.functions.text import blank_if_null, is_present, match_key
from martstar.operators.frames import exact_values
from martstar.operators.keys import number_rows_counted


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    # natural key compared by the match rule (text) or exactly (dates)
    collated: bool = True
    # NULL read as empty before matching
    fold_null: bool = True


DATE = DimensionSpec("dim_date", "date_key", ("full_date",),
                     ("day_num", "month_num", "month_name", "quarter_num", "year_num"), collated=False, fold_null=False)
PRODUCT = DimensionSpec("dim_product", "product_key", ("sku",), ("style", "category", "size", "design_no", "stock"),
                        fold_null=False)
LOCATION = DimensionSpec("dim_location", "location_key", ("ship_city", "ship_state", "ship_country"), ())
CHANNEL = DimensionSpec("dim_channel", "channel_key", ("sales_channel", "fulfilment", "b2b"), ())
CUSTOMER = DimensionSpec("dim_customer", "customer_key", ("customer",), ())

DIMENSIONS = {"date": DATE, "product": PRODUCT, "location": LOCATION, "channel": CHANNEL}

# lines with one spelling from which on its key is sent to every task, so that no single task gets them all
FREQUENT_LINES = 100_000

# the clean-line column that carries each natural key part
SOURCE_COLUMN = {"full_date": "sale_date"}


@dataclass
class Dimension:
    """A built dimension: its rows, its member count and its spec.

    ``spellings`` optionally maps every exact spelling of the natural key seen
    while building (columns ``_s0``.., NULL already read as empty where the
    dimension does so) to its member key. Lines built from the same input can
    then find their key by exact, binary equality instead of by collation.
    ``frequent`` is the part of that map with at least ``FREQUENT_LINES`` lines each.
    ``lines`` is the number of lines that the map was built from or will be joined with.
    """

    spec: DimensionSpec
    df: DataFrame
    rows: int
    spellings: DataFrame | None = None
    spelling_rows: int = 0
    frequent: DataFrame | None = None
    lines: int = 0

    @property
    def key(self) -> str:
        return self.spec.key

    def carrying(self, columns: DataFrame) -> "Dimension":
        """This dimension with a map of spellings that also holds ``columns``, a table with one row per member key."""
        return replace(self, spellings=self.spellings.join(columns, self.key),
                       frequent=None if self.frequent is None else self.frequent.join(columns, self.key))

    def match_columns(self, prefix: str = "_m") -> list[Column]:
        """Join keys computed from the dimension's own spelling."""
        out = []
        for i, part in enumerate(self.spec.natural_key):
            c = F.col(part)
            out.append((match_key(c) if self.spec.collated else c).alias(f"{prefix}{i}"))
        return out


def line_match_columns(spec: DimensionSpec, prefix: str = "_m") -> list[Column]:
    """Join keys of a clean line for ``spec``, matching ``Dimension.match_columns``."""
    out = []
    for i, part in enumerate(spec.natural_key):
        c = F.col(SOURCE_COLUMN.get(part, part))
        if spec.fold_null:
            c = blank_if_null(c)
        out.append((match_key(c) if spec.collated else c).alias(f"{prefix}{i}"))
    return out


def group_members(rows: DataFrame, id_col: str, parts: Sequence[str], carried: Sequence[str] = (),
                  collated: bool = True, with_spellings: bool = False):
    """One row per member of ``parts``: ``_first`` (lowest id) and the spelling of that row.

    ``rows`` must already hold the natural key texts as they should be shown
    (NULL folded where the dimension reads NULL as empty). With
    ``with_spellings`` also returns every exact spelling (``_s0``..) with its
    ``_lines`` and the ``_member_first`` of its member.
    """
    parts, carried = list(parts), list(carried)
    exact = rows.groupBy(*parts, *carried).agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_lines"))
    if carried:  # lines are combined by hash before texts are compared by their first line, which needs a sort
        exact = exact.groupBy(*parts).agg(F.min_by(F.struct(*carried), "_first").alias("_carried"),
                                          F.min("_first").alias("_first"), F.sum("_lines").alias("_lines"))
    if not collated:
        members = exact.select("_first", *parts, *([F.col("_carried." + c) for c in carried]))
        return (members, None) if with_spellings else members
    if with_spellings:
        exact = exact.checkpoint(eager=True)
    keys = [f"_g{i}" for i in range(len(parts))]
    spelled = F.struct(*parts, *([F.col("_carried")] if carried else []))
    grouped = exact.groupBy(*[match_key(p).alias(k) for p, k in zip(parts, keys)]).agg(
        F.min("_first").alias("_first"),
        F.min_by(spelled, "_first").alias("_member"),
    )
    cols = [F.col("_first")] + [F.col(f"_member.{p}").alias(p) for p in parts]
    cols += [F.col(f"_member._carried.{c}").alias(c) for c in carried]
    members = grouped.select(*cols)
    if not with_spellings:
        return members
    spellings = exact.select("_lines", *[F.col(p).alias(f"_s{i}") for i, p in enumerate(parts)],
                             *[match_key(p).alias(k) for p, k in zip(parts, keys)]).join(
        grouped.select(*keys, F.col("_first").alias("_member_first")), keys).drop(*keys)
    return members, spellings


def _numbered(spec: DimensionSpec, members: DataFrame, columns: Sequence[str],
              spellings: DataFrame | None = None) -> Dimension:
    keyed, rows = number_rows_counted(members, ["_first"], spec.key)
    dim = Dimension(spec, keyed.select(spec.key, *columns), rows)
    if spellings is not None:
        # materialised once: every lookup then scans a finished, dimension-sized map
        known = spellings.join(keyed.select(F.col("_first").alias("_member_first"), spec.key),
                               "_member_first").drop("_member_first").checkpoint(eager=True)
        dim.spelling_rows, lines = known.agg(F.count(F.lit(1)), F.sum("_lines")).first()
        dim.spellings, dim.lines = known.drop("_lines"), lines or 0
        dim.frequent = known.filter(F.col("_lines") >= FREQUENT_LINES).drop("_lines")
    return dim


def build_dim_date(clean: DataFrame) -> Dimension:
    """Observed sale dates with calendar attributes; keys by each date's lowest sales_id."""
    dates = clean.filter(F.col("sale_date").isNotNull()).select("sales_id", F.col("sale_date").alias("full_date"))
    members = group_members(dates, "sales_id", ["full_date"], collated=False)
    dim = _numbered(DATE, members, ["full_date"])
    dim.df = dim.df.select(DATE.key, "full_date", *calendar_columns("full_date"))
    return dim


def build_dim_location(clean: DataFrame) -> Dimension:
    """Every delivery (city, state, country) on clean lines, blanks included."""
    return _build_folded(clean, LOCATION)


def build_dim_channel(clean: DataFrame) -> Dimension:
    """Every (sales channel, fulfilment, business-buyer flag) on clean lines."""
    return _build_folded(clean, CHANNEL)


def _build_folded(clean: DataFrame, spec: DimensionSpec) -> Dimension:
    rows = clean.select("sales_id", *[blank_if_null(c).alias(c) for c in spec.natural_key])
    members, spellings = group_members(rows, "sales_id", spec.natural_key, with_spellings=True)
    return _numbered(spec, members, spec.natural_key, spellings)


def build_dim_customer(international: DataFrame) -> Dimension:
    """Every wholesale buyer, surrounding spaces aside; buyers without a name are one member."""
    rows = international.select("raw_id", F.trim(blank_if_null("customer")).alias("customer"))
    members, spellings = group_members(rows, "raw_id", CUSTOMER.natural_key, with_spellings=True)
    return _numbered(CUSTOMER, members, CUSTOMER.natural_key, spellings)


def master_attributes(master: DataFrame) -> DataFrame:
    """Design number and stock per SKU member of the staged product master.

    The master lists some SKUs more than once; the row with the lowest
    ``raw_id`` wins. Columns: ``_g0`` (the SKU match key), design_no, stock.
    """
    exact = master.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.min("raw_id").alias("_first"),
        F.min_by(F.struct("design_no", "stock"), "raw_id").alias("_attrs"),
    )
    grouped = exact.groupBy(match_key("sku").alias("_g0")).agg(F.min_by(F.col("_attrs"), "_first").alias("_attrs"))
    return grouped.select("_g0", "_attrs.design_no", "_attrs.stock")


class ProductConflict(ValueError):
    """Sales lines or master rows of one SKU disagree and the caller asked for an error."""


def build_dim_product(clean: DataFrame, master: DataFrame, on_conflict: str = "first") -> Dimension:
    """SKUs actually sold (neither NULL nor empty), enriched from the product master.

    style, category and size come from the member's lowest sales_id line;
    design_no and stock from the master row with the lowest raw_id whose SKU
    matches, NULL when none does. With ``on_conflict="error"`` a SKU whose
    lines or master rows disagree raises ``ProductConflict`` naming a sample.
    """
    if on_conflict not in ("first", "error"):
        raise ValueError(f"on_conflict must be first or error, not {on_conflict!r}")
    if on_conflict == "error":
        sample = product_disagreements(clean, master).limit(10).collect()
        if sample:
            raise ProductConflict(f"SKUs with disagreeing attributes: {[tuple(r) for r in sample]}")
    sold = clean.filter(is_present("sku")).select("sales_id", "sku", "style", "category", "size")
    members, spellings = group_members(sold, "sales_id", ["sku"], ["style", "category", "size"], with_spellings=True)
    enriched = members.withColumn("_g0", match_key("sku")).join(master_attributes(master), "_g0", "left").drop("_g0")
    return _numbered(PRODUCT, enriched, ["sku", "style", "category", "size", "design_no", "stock"], spellings)


def product_disagreements(clean: DataFrame, master: DataFrame) -> DataFrame:
    """SKU members whose sales lines or master rows disagree on their attributes.

    Columns: sku (lowest-id spelling), source ('sales' or 'master'), variants
    (distinct attribute tuples, compared exactly). The dimension still takes one
    row per member; this report makes that choice visible.
    """
    sold = clean.filter(is_present("sku")).select("sales_id", "sku", "style", "category", "size")
    known = exact_values(sold, "sku").select(match_key("sku").alias("_g")).distinct()
    listed = master.filter(F.col("sku").isNotNull()).withColumn("_g", match_key("sku")).join(known, "_g", "left_semi").select(F.col("raw_id").alias("sales_id"), "sku", "design_no", "stock")
    out = None
    for source, rows, attrs in (("sales", sold, ["style", "category", "size"]), ("master", listed, ["design_no", "stock"])):
        exact = rows.groupBy("sku", *attrs).agg(F.min("sales_id").alias("_first"))
        tuples = exact.groupBy(match_key("sku").alias("_g"), *attrs).agg(
            F.min("_first").alias("_first"), F.min_by("sku", "_first").alias("sku"))
        per = tuples.groupBy("_g").agg(
            F.min_by("sku", "_first").alias("sku"), F.count(F.lit(1)).alias("variants")
        ).filter(F.col("variants") > 1)
        part = per.select("sku", F.lit(source).alias("source"), F.col("variants").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out
