"""Physical plans: no Cartesian products or nested loops, no Python in the reports, pushed filters."""

from __future__ import annotations

import pytest

from folders import DATA_DIR
from vitrine import jobs
from vitrine.reference_sql import available

ROOT = f"{DATA_DIR}/sf0.01"
READ_ONLY = [n for n in available() if hasattr(jobs, n) and n not in {
    "setup_typed_tables", "ingest_order_headers", "ingest_order_reviews", "ingest_lookup_tables",
    "materialize_locations", "export_extract", "main_dashboard_extracts", "other_report_extracts",
    "deduplicate_fact_rows"}]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_nested_loop_or_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, ROOT))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["median_delivery_time", "approx_delivery_quantiles", "delivery_time_boxplot",
                                  "median_basket_size", "approx_median_basket_size", "basket_log_scatter"])
def test_aggregates_sort_nothing_across_the_cluster(spark, name):
    assert "rangepartitioning" not in plan_text(getattr(jobs, name)(spark, ROOT))


@pytest.mark.parametrize("name", ["state_freight_flow", "zip_freight_flow", "zip_shipment_flow", "shipping_distance",
                                  "zip_shipment_flow_corrected"])
def test_shipping_reports_scan_orders_and_items_once(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, ROOT))
    for table in ("order_headers", "order_items"):
        assert plan.count(f"{table}.parquet") == 1, f"{name} scans {table} more than once"


def test_null_filter_reaches_the_scan(spark):
    plan = plan_text(jobs.delivery_time(spark, ROOT))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), IsNotNull(order_delivered_customer_date)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.daily_sales(spark, ROOT))
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(18,2)>" in plan
