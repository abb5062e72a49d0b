"""Every query with a fixed answer against its independent DuckDB statement."""

from __future__ import annotations

import pytest

from compare import differences, duckdb_rows
from martstar.plans import jobs
from martstar.plans.reference_sql import reference_statements

STATEMENTS = reference_statements()
# slower whole-pipeline queries, checked on the smallest tables only
ODD_SUBSET = ["clean_sales", "build_fact_sales", "cancellation_by_fulfilment", "sales_performance",
              "top_cities_per_state", "category_pair_co_orders", "status_distribution", "duplicate_profile",
              "location_spelling_variants", "product_master_conflicts", "international_revenue_by_customer",
              "fulfilment_effect", "cancellation_alerts", "promotion_performance", "restated_headlines", "late_orders",
              "cancellation_hotspots", "repaired_dates", "repaired_star", "sales_as_reported", "withdraw_landing",
              "repeated_status_lines", "shifted_international_rows", "build_fact_wholesale",
              "product_reference_components", "exact_duplicate_lines", "order_summary", "coerced_values_report"]


def _check(spark, folder, name):
    names, ref = duckdb_rows(folder, STATEMENTS[name])
    df = getattr(jobs, name)(spark, folder)
    assert list(df.columns) == names
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(ref)
    assert differences(got, ref) == []


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_matches_reference_on_odd_tables(spark, odd, name):
    _check(spark, odd, name)
