"""CSV staging, key numbering and the warehouse store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martstar.operators.keys import number_rows_counted
from martstar.sources.layouts import INTERNATIONAL, SALES
from martstar.sources.staging import stage_csv
from martstar.sources.warehouse import Warehouse


def _write(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\r\n".join(lines) + "\r\n")


def _sales_line(index, order, status, city, extra_fields=None):
    fields = [str(index), order, "04-30-22", status, "Platform", "Marketplace", "Standard", "ST1", "K1", "Kurta",
              "M", "X1", "Shipped", "1", "INR", "100.00", city, "Maharashtra", "411001", "IN", '"P1,P2"', "False",
              "Courier", ""]
    if extra_fields is not None:
        fields = fields[:extra_fields]
    return ",".join(fields)


def test_csv_dialect(spark, scratch):
    # a made-up export with the dialect's edge cases
    path = f"{scratch}/sales.csv"
    _write(path, [
        "idx,some,unrelated,header",
        _sales_line(0, "A1", "Shipped", ""),
        _sales_line(1, "A2", "\\N", '""'),
        _sales_line(2, "A3", "NULL", '"he ""x"" y"'),
        _sales_line(3, "A4", " Shipped ", '"p,q"'),
        _sales_line(4, "A5", "Shipped", "Pune", extra_fields=10),
    ])
    staged = stage_csv(spark, path, SALES, keep_flag=True)
    rows = {r.order_id: r for r in staged.collect()}
    assert [rows[o].raw_id for o in ("A1", "A2", "A3", "A4", "A5")] == [1, 2, 3, 4, 5]
    assert rows["A1"].ship_city == "" and rows["A2"].ship_city == ""
    assert rows["A2"].status is None and rows["A3"].status is None
    assert rows["A3"].ship_city == 'he "x" y' and rows["A4"].ship_city == "p,q"
    assert rows["A4"].status == " Shipped " and rows["A1"].promotion_ids == "P1,P2"
    assert rows["A5"].malformed and not rows["A1"].malformed
    assert rows["A1"].index_no == 0


def test_csv_multiline_and_international_order(spark, scratch):
    path = f"{scratch}/intl.csv"
    _write(path, ["a,b,c,d,e,f,g,h,i,j", '0,01-03-23,Jan-23,"Shop\r\nOne",STY,STY-RD-M,M,2,369.00,738.00'])
    staged = stage_csv(spark, path, INTERNATIONAL, multi_line=True).collect()
    assert len(staged) == 1
    row = staged[0]
    assert (row.style, row.sku, row.size, row.pcs) == ("STY", "STY-RD-M", "M", "2")
    # the quoted line break stays inside the one value; the reader normalises it to a newline
    assert row.customer.replace("\r\n", "\n") == "Shop\nOne"


def test_raw_ids_follow_file_order_across_splits(spark, scratch):
    path = f"{scratch}/big.csv"
    _write(path, ["h"] + [_sales_line(i, f"O{i}", "Shipped", "Pune") for i in range(3000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        staged = stage_csv(spark, path, SALES)
        assert staged.rdd.getNumPartitions() >= 1
        rows = staged.select("raw_id", "index_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r.raw_id == r.index_no + 1 for r in rows) and len(rows) == 3000


def test_number_rows_is_dense_in_order_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("v")).repartition(13)
    keyed, n = number_rows_counted(df, ["v"], "k", partitions=6)
    rows = sorted((r.v, r.k) for r in keyed.collect())
    assert n == 5000
    assert [k for _, k in rows] == list(range(1, 5001))


def test_warehouse_replace_is_atomic_and_versions_are_kept(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace({"a": spark.range(3), "b": spark.range(5)})
    assert wh.row_count("a") == 3 and wh.table("b").count() == 5
    with pytest.raises(Exception):
        wh.replace({"a": spark.range(10), "b": spark.range(1).select(F.raise_error(F.lit("stop")))})
    assert wh.table("a").count() == 3
    wh.append({"a": spark.range(2)})
    assert wh.table("a").count() == 5 and wh.row_count("a") == 5
    wh.replace({"a": spark.range(1)})
    assert wh.table("a").count() == 1


def test_reports_over_the_stored_star_equal_reports_over_exports(spark, small):
    from compare import differences
    from martstar.plans import pipeline, reports
    from martstar.plans.star import Star

    wh = pipeline.run(spark, small)
    stored, fresh = pipeline.stored_star(wh), Star.from_exports(spark, small)
    for report in (reports.cancellation_by_fulfilment, reports.sales_performance, reports.order_summary,
                   reports.top_cities_per_state):
        assert differences(report(stored).collect(), report(fresh).collect()) == []


def test_failed_validation_leaves_tables_as_they_were(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace({"a": spark.range(3)})

    def reject(written):
        assert written["a"].count() == 7
        raise ValueError("duplicate keys")

    with pytest.raises(ValueError):
        wh.replace({"a": spark.range(7)}, validate=reject)
    assert wh.table("a").count() == 3
    assert Warehouse(spark, f"{scratch}/wh").table("a").count() == 3
