"""Declared layouts of the three exports and their staging tables.

Every export field is text; only the landing id and the export's own row index
are integers. Fields bind by position. A layout lists the export's fields in
file order (``None`` marks a field discarded at staging), the staged column
order, and the declared width in characters of each staged text column
(``None`` means unlimited).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    table: str
    position_column: str
    export_fields: tuple[str | None, ...]
    staged_columns: tuple[str, ...]
    widths: dict[str, int | None]

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.staged_columns if c not in ("raw_id", self.position_column))

    def staged_schema(self) -> T.StructType:
        fields = [T.StructField("raw_id", T.LongType(), False), T.StructField(self.position_column, T.IntegerType(), True)]
        fields += [T.StructField(c, T.StringType(), True) for c in self.text_columns]
        return T.StructType(fields)

    def export_schema(self) -> T.StructType:
        """Schema of a landed export table: ids, then every export field as text in file order."""
        fields = [T.StructField("raw_id", T.LongType(), True), T.StructField(self.position_column, T.IntegerType(), True)]
        for name in self.export_fields[1:]:
            if name is not None:
                fields.append(T.StructField(name, T.StringType(), True))
        return T.StructType(fields)

    def csv_schema(self) -> T.StructType:
        """Positional all-text schema for the CSV file, discarded fields included."""
        names = [n if n is not None else f"_discarded_{i}" for i, n in enumerate(self.export_fields)]
        return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SALES = Layout(
    table="raw_sales",
    position_column="index_no",
    export_fields=(
        "index_no", "order_id", "date_text", "status", "fulfilment", "sales_channel", "ship_service_level",
        "style", "sku", "category", "size", "asin", "courier_status", "qty", "currency", "amount",
        "ship_city", "ship_state", "ship_postal_code", "ship_country", "promotion_ids", "b2b",
        "fulfilled_by", None,
    ),
    staged_columns=(
        "raw_id", "index_no", "order_id", "date_text", "status", "fulfilment", "sales_channel",
        "ship_service_level", "style", "sku", "category", "size", "asin", "courier_status", "qty",
        "currency", "amount", "ship_city", "ship_state", "ship_postal_code", "ship_country",
        "promotion_ids", "b2b", "fulfilled_by",
    ),
    # declared staging widths in characters
    widths={
        "order_id": 100, "date_text": 50, "status": 100, "fulfilment": 100, "sales_channel": 100,
        "ship_service_level": 100, "style": 100, "sku": 100, "category": 100, "size": 50, "asin": 100,
        "courier_status": 100, "qty": 50, "currency": 20, "amount": 50, "ship_city": 100,
        "ship_state": 100, "ship_postal_code": 30, "ship_country": 50, "promotion_ids": None,
        "b2b": 20, "fulfilled_by": 50,
    },
)

INTERNATIONAL = Layout(
    table="raw_international_sales",
    position_column="row_no",
    # the export carries a month label third and the style before the sku
    export_fields=("row_no", "date_text", "months", "customer", "style", "sku", "size", "pcs", "rate", "gross_amount"),
    staged_columns=("raw_id", "row_no", "date_text", "customer", "sku", "style", "size", "pcs", "rate", "gross_amount"),
    # declared staging widths in characters
    widths={
        "date_text": 50, "customer": 255, "sku": 100, "style": 100, "size": 50, "pcs": 50, "rate": 50,
        "gross_amount": 50,
    },
)

PRODUCTS = Layout(
    table="raw_product_master",
    position_column="row_no",
    export_fields=("row_no", "sku", "design_no", "stock", "category", "size", "color"),
    staged_columns=("raw_id", "row_no", "sku", "design_no", "stock", "category", "size"),
    # declared staging widths in characters
    widths={"sku": 100, "design_no": 100, "stock": 50, "category": 100, "size": 50},
)

LAYOUTS = {layout.table: layout for layout in (SALES, INTERNATIONAL, PRODUCTS)}
