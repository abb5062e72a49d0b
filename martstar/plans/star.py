"""The star, derived lazily from staged exports.

``Star`` holds the staged tables and builds the clean lines, each dimension and
the fact only when asked. Reports ask for the fact with just the dimension keys
they need: every fact-bound line matches exactly one member of every
dimension, so leaving out a lookup neither adds nor loses a line, and Catalyst
then prunes the unused dimension work entirely.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from martstar.operators import dimensions as dm
from martstar.operators import facts as fx
from martstar.operators.clean import clean_international, clean_sales
from martstar.operators.grouping import Grouping, group_ids
from martstar.sources import staging

ALL_DIMENSIONS = ("date", "product", "location", "channel")


class Star:
    def __init__(self, staged_sales: DataFrame, staged_products: DataFrame | None = None,
                 staged_international: DataFrame | None = None, clean: DataFrame | None = None,
                 stored_fact: DataFrame | None = None):
        self.staged_sales = staged_sales
        self.staged_products = staged_products
        self.staged_international = staged_international
        self._clean = clean
        self._stored_fact = stored_fact

    @classmethod
    def from_exports(cls, spark: SparkSession, folder: str) -> "Star":
        """A star over the landed exports in ``folder``."""
        return cls(
            staging.stage_sales(spark, folder),
            staging.stage_products(spark, folder),
            staging.stage_international(spark, folder),
        )

    @cached_property
    def clean(self) -> DataFrame:
        return self._clean if self._clean is not None else clean_sales(self.staged_sales)

    @cached_property
    def international(self) -> DataFrame:
        if self.staged_international is None:
            raise ValueError("this star has no international export")
        return clean_international(self.staged_international)

    @cached_property
    def dim_date(self) -> dm.Dimension:
        return dm.build_dim_date(self.clean)

    @cached_property
    def dim_product(self) -> dm.Dimension:
        if self.staged_products is None:
            raise ValueError("the product dimension needs the product master")
        return dm.build_dim_product(self.clean, self.staged_products)

    @cached_property
    def dim_location(self) -> dm.Dimension:
        return dm.build_dim_location(self.clean)

    @cached_property
    def dim_channel(self) -> dm.Dimension:
        return dm.build_dim_channel(self.clean)

    def dimension(self, name: str) -> dm.Dimension:
        return getattr(self, f"dim_{name}")

    def fact_lines(self, dims: tuple[str, ...] = ALL_DIMENSIONS, groupings: Sequence[Grouping] = (),
                   carried: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Fact-bound lines carrying the keys of ``dims`` and the measures, flags and order_state.

        A star read from the warehouse answers from the stored fact, which
        already holds every key; otherwise the lines are looked up from the
        clean lines. Where that shuffles them, they get the group ids of
        ``groupings`` on the way, so they needn't be shuffled again for those.
        Lookups also give them the columns of ``carried``, which holds a table
        with one row per member key for some dimensions.
        """
        if self._stored_fact is not None:
            return self._stored_fact
        found = {d: self.dimension(d) for d in dims}
        for name, columns in (carried or {}).items():
            found[name] = found[name].carrying(columns)
        for g in groupings:
            dim = found[g.dimension]
            if dim.spelling_rows > fx.BROADCAST_MAX_ROWS:
                found[g.dimension] = dim.carrying(group_ids(dim, g.attributes, g.gid))
        lines = fx.fact_lines(self.clean, found.values())
        return fx.with_order_state(lines).withColumnRenamed("sales_id", "fact_id")

    def lines_carrying(self, dims: tuple[str, ...] = ALL_DIMENSIONS, **columns: Column) -> DataFrame:
        """Fact-bound lines as in ``fact_lines``, with ``columns`` computed from their staged sales lines."""
        lines = fx.fact_lines(clean_sales(self.staged_sales, **columns), [self.dimension(d) for d in dims])
        return fx.with_order_state(lines).withColumnRenamed("sales_id", "fact_id")

    @cached_property
    def fact(self) -> DataFrame:
        if self._stored_fact is not None:
            return self._stored_fact
        return fx.build_fact(self.clean, self.dim_date, self.dim_product, self.dim_location, self.dim_channel)

    @cached_property
    def rejected(self) -> DataFrame:
        return fx.rejected_lines(self.clean)
