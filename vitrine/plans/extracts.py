"""Dashboard extracts: reports written as CSV, with the locations lookup materialised once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from vitrine.plans import categories, customers, delivery, geography, reviews, sales, sellers, shipping
from vitrine.sources.sinks import read_extract, write_counted_extract, write_extract
from vitrine.sources.store import TableStore
from vitrine.sources.tables import Tables

Report = Callable[[Tables], DataFrame]

MAIN_REPORTS: dict[str, Report] = {
    "customer_order_value": customers.customer_order_value,
    "category_days_at_top": categories.category_days_at_top,
    "delivery_time": delivery.delivery_time,
    "daily_sales": sales.daily_sales,
    "daily_review_score": reviews.daily_review_score,
    "state_freight_flow": shipping.state_freight_flow,
}

OTHER_REPORTS: dict[str, Report] = {
    "monthly_top_category": categories.monthly_top_category,
    "shipping_distance": shipping.shipping_distance,
    "delivery_forecast_error": delivery.delivery_forecast_error,
    "quarterly_sales": sales.quarterly_sales,
    "state_sales": geography.state_sales,
    "daily_zip_sales": geography.daily_zip_sales,
    "daily_score_distribution": reviews.daily_score_distribution,
    "seller_sales": sellers.seller_sales,
    "zip_weight_flow": shipping.zip_weight_flow,
    "zip_shipment_flow": shipping.zip_shipment_flow,
    "zip_freight_flow": shipping.zip_freight_flow,
}


def materialize_locations(t: Tables, store: TableStore) -> DataFrame:
    """Store the per-prefix lookup as the ``locations`` table (a rerun replaces it); read it back.

    Reading the stored table gives later joins a file-size estimate, so the
    planner broadcasts it when it is small and shuffles otherwise.
    """
    return store.replace("locations", geography.build_locations(t))


def export_extract(t: Tables, store: TableStore) -> DataFrame:
    """Write daily sales as a CSV extract and return the file read back as text, in file order."""
    path = write_extract(store, "daily_sales", sales.daily_sales(t))
    return read_extract(store.spark, path, ["day", "revenue"]).orderBy("day")


def write_extracts(t: Tables, store: TableStore, reports: dict[str, Report]) -> DataFrame:
    """Build the lookup once, write every report as CSV, and count the data rows written."""
    located = t.with_locations(materialize_locations(t, store))
    counts = [(name, write_counted_extract(store, name, report(located))) for name, report in reports.items()]
    return store.spark.createDataFrame(counts, "extract string, row_count long").orderBy("extract")


def with_shared_joins(t: Tables, store: TableStore) -> Tables:
    """Store orders with their customers, and with their sellers' places, which six of the exploratory reports share."""
    placed = replace(t, customer_orders=store.replace("customer_orders", geography.customer_orders(t)))
    return replace(placed, order_routes=store.replace("order_routes", shipping.order_routes(placed)))


def main_dashboard_extracts(t: Tables, store: TableStore) -> DataFrame:
    """The six main dashboard reports as CSV extracts."""
    return write_extracts(t, store, MAIN_REPORTS)


def other_report_extracts(t: Tables, store: TableStore) -> DataFrame:
    """The eleven exploratory reports as CSV extracts."""
    return write_extracts(with_shared_joins(t, store), store, OTHER_REPORTS)
