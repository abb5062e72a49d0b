"""A fourteen-line sales export built by the tests, with the edge cases the rules must handle.

All values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martstar.sources.layouts import PRODUCTS, SALES

# raw_id, order_id, date_text, status, fulfilment, sku, qty, amount, ship_city
EDGE_LINES = [
    (1, "A1", "04-30-22", "Shipped", "Platform", "K1", "1", "100.00", "Pune"),
    (2, "A1", "04-30-22", "Shipped", "Platform", "K1", "1", "100.00", "Pune"),
    (3, "A2", " 05-01-22 ", "Shipped - Delivered to Buyer", "Merchant", "k1", "2", "200.505", "PUNE"),
    (4, "A3", "05-01-22", "Cancelled", "Merchant", "K2", "0", "", "Mahé"),
    (5, "A4", "05-01-22", "CANCELLED", "Platform", "K2", "1", "50.00", "MAHE"),
    (6, "A5", "06-15-22", "Shipped - Returned to Seller", "Merchant", "K3", "1", "80.00", ""),
    (7, "A6", "06-15-22", "Shipped - Returning to Seller", "Merchant", "K3", "1", "70.00", None),
    (8, "A7", "12-31-69", "Pending - Waiting", "Platform", "K1", "2.9", "30.00", "Pune "),
    (9, "A8", "01-01-70", "Shipped - Picked Up", "Merchant", "K2", "1", "12abc", "Pune"),
    (10, "A9", "04-30-22", "Partly Cancelled", "Platform", "K2", "1", "40.00", "Pune"),
    (11, "A10", "04-30-22", None, "Platform", "K3", None, None, "Pune"),
    (12, "A11", "13-45-22", "Shipped", "Platform", "K1", "1", "10.00", "Pune"),
    (13, "A12", "04-30-22", "Shipped", "Platform", "", "1", "20.00", "Pune"),
    (14, "A13", "04-30-22", "Shipped", "Platform", None, "1", "5.00", "Pune"),
]

# sku, design_no, stock
EDGE_MASTER = [("K1", "D1", "5"), ("K1", "D1", "5"), ("K2", "", "0"), ("K9", "D9", "1")]

CONSTANTS = {
    "sales_channel": "Marketplace", "ship_service_level": "Standard", "style": "ST1", "category": "Kurta",
    "size": "M", "asin": "X1", "courier_status": "Shipped", "currency": "INR", "ship_state": "Maharashtra",
    "ship_postal_code": "411001", "ship_country": "IN", "promotion_ids": "P1,P2", "b2b": "False",
    "fulfilled_by": "Courier",
}


def staged_sales(spark: SparkSession, lines=EDGE_LINES) -> DataFrame:
    rows = []
    for raw_id, order_id, date_text, status, fulfilment, sku, qty, amount, city in lines:
        values = dict(CONSTANTS, order_id=order_id, date_text=date_text, status=status, fulfilment=fulfilment,
                      sku=sku, qty=qty, amount=amount, ship_city=city)
        rows.append((raw_id, raw_id - 1, *[values[c] for c in SALES.text_columns]))
    return spark.createDataFrame(rows, SALES.staged_schema())


def staged_master(spark: SparkSession, rows=EDGE_MASTER) -> DataFrame:
    data = [(i + 1, i, sku, design, stock, "KURTA", "M") for i, (sku, design, stock) in enumerate(rows)]
    return spark.createDataFrame(data, PRODUCTS.staged_schema())
