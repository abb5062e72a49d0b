"""Blocks merged into the warehouse leave every table as a full refresh over all rows would."""

from __future__ import annotations

import pytest
from martstar.plans import pipeline
from martstar.sources.tables import declared_tables
from martstar.sources.warehouse import Warehouse

#: Reference statement of every table that a merge grows.
REFERENCES = {
    "raw_sales": "stage_sales_export", "raw_international_sales": "stage_international_export",
    "raw_product_master": "stage_product_master", "sales_clean": "clean_sales", "dim_date": "build_dim_date",
    "dim_product": "build_dim_product", "dim_location": "build_dim_location", "dim_channel": "build_dim_channel",
    "fact_sales": "build_fact_sales", "rejected_lines": "rejected_fact_lines",
}


def test_declared_tables_are_typed_empty_and_readable_by_name(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    pipeline.set_up(wh)
    for name, schema in declared_tables().items():
        table = spark.table(f"{wh.database}.{name}")
        assert table.isEmpty()
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schema]
    listed = pipeline.data_dictionary(wh).collect()
    assert len(listed) == sum(len(schema) for schema in declared_tables().values())
    assert all(r.row_count == r.filled_values == r.distinct_values == 0 for r in listed)


def test_data_dictionary_counts_exact_values(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    pipeline.set_up(wh)
    rows = [(1, "Pune", "", None), (2, "pune", "", None), (3, "Pune", "MH", None)]
    wh.replace({"dim_location": spark.createDataFrame(rows, declared_tables()["dim_location"])})
    wh.register()
    found = {r.column_name: tuple(r)[4:] for r in pipeline.data_dictionary(wh).collect() if r.table_name == "dim_location"}
    assert found == {"location_key": (3, 3, 3), "ship_city": (3, 3, 2), "ship_state": (3, 3, 2), "ship_country": (3, 0, 0)}


def test_views_cover_appended_rows(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.append({"a": spark.range(3)})
    wh.append({"a": spark.range(5)})
    wh.register()
    assert spark.table(f"{wh.database}.a").count() == wh.row_count("a") == 8
    assert Warehouse(spark, f"{scratch}/other").database != wh.database


def test_commits_follow_the_log_when_the_clock_is_set_back(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace({"a": spark.range(3)})
    monkeypatch.setattr("martstar.sources.warehouse.time.time_ns", lambda: 1)
    Warehouse(spark, f"{scratch}/wh").replace({"a": spark.range(7)})
    assert Warehouse(spark, f"{scratch}/wh").table("a").count() == 7
