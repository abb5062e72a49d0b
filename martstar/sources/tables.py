"""The warehouse's declared tables: column names, order and types.

The three staging tables follow the export layouts; the clean lines and the
star are declared here.
"""

from __future__ import annotations

from pyspark.sql import types as T

from martstar.sources.layouts import INTERNATIONAL, PRODUCTS, SALES

TYPED_TABLES = {
    "sales_clean": """
        sales_id bigint, order_id string, sale_date date, sku string, style string, category string, size string,
        qty int, amount decimal(12,2), status string, fulfilment string, sales_channel string,
        courier_status string, ship_city string, ship_state string, ship_country string, b2b string,
        fulfilled_by string, is_cancelled tinyint, line_revenue decimal(12,2), is_returned tinyint,
        is_successful tinyint""",
    "dim_date": """
        date_key bigint, full_date date, day_num int, month_num int, month_name string, quarter_num int,
        year_num int""",
    "dim_product": """
        product_key bigint, sku string, style string, category string, size string, design_no string,
        stock string""",
    "dim_location": "location_key bigint, ship_city string, ship_state string, ship_country string",
    "dim_channel": "channel_key bigint, sales_channel string, fulfilment string, b2b string",
    "fact_sales": """
        fact_id bigint, date_key bigint, product_key bigint, location_key bigint, channel_key bigint,
        order_id string, qty int, amount decimal(12,2), line_revenue decimal(12,2), is_cancelled tinyint,
        is_returned tinyint, is_successful tinyint, order_state string""",
}


def declared_tables() -> dict[str, T.StructType]:
    """Schema of each of the nine tables, by name, in load order. Needs an active session to read the types."""
    staged = {layout.table: layout.staged_schema() for layout in (SALES, INTERNATIONAL, PRODUCTS)}
    return staged | {name: T.StructType.fromDDL(columns) for name, columns in TYPED_TABLES.items()}
