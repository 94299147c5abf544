"""Every report as a job of ``(spark, root)``, reading the typed tables under ``root``.

A job loads the table bundle (lazily: nothing is read until an action) and
returns the report's DataFrame, so callers choose how to act on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import (
    audit,
    categories,
    customers,
    delivery,
    extracts,
    geography,
    models,
    orders,
    reviews,
    sales,
    sellers,
    shipping,
)
from vitrine.sources import ingest
from vitrine.sources.store import TableStore
from vitrine.sources.tables import Tables, load_tables

Job = Callable[[SparkSession, str], DataFrame]


def _job(report: Callable[[Tables], DataFrame]) -> Job:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return report(load_tables(spark, root))

    run.__name__ = report.__name__
    run.__qualname__ = report.__name__
    run.__doc__ = report.__doc__
    return run


def _stored_job(report: Callable[[Tables, TableStore], DataFrame], folder: str) -> Job:
    """A report that writes tables, storing them under ``<shared folder>/vitrine/<folder>``."""

    def run(spark: SparkSession, root: str) -> DataFrame:
        return report(load_tables(spark, root), TableStore.shared(spark, folder))

    run.__name__ = report.__name__
    run.__qualname__ = report.__name__
    run.__doc__ = report.__doc__
    return run


def _ingest_job(step: Callable[[SparkSession, str, TableStore], DataFrame], folder: str) -> Job:
    """An ingest step reading raw tables under ``root`` and storing typed ones in the shared folder."""

    def run(spark: SparkSession, root: str) -> DataFrame:
        return step(spark, root, TableStore.shared(spark, folder))

    run.__name__ = step.__name__
    run.__qualname__ = step.__name__
    run.__doc__ = step.__doc__
    return run


# Setup, ingest and extracts (write tables, then return what they read back)
setup_typed_tables = _ingest_job(ingest.setup_typed_tables, "typed")
ingest_order_headers = _ingest_job(ingest.ingest_order_headers, "typed")
ingest_order_reviews = _ingest_job(ingest.ingest_order_reviews, "typed")
ingest_lookup_tables = _ingest_job(ingest.ingest_lookup_tables, "typed")
load_published_csv = _ingest_job(ingest.load_published_csv, "typed")
deduplicate_fact_rows = _ingest_job(ingest.deduplicate_fact_rows, "clean")
materialize_locations = _stored_job(extracts.materialize_locations, "typed")
export_extract = _stored_job(extracts.export_extract, "extracts/daily")
main_dashboard_extracts = _stored_job(extracts.main_dashboard_extracts, "extracts/main")
other_report_extracts = _stored_job(extracts.other_report_extracts, "extracts/other")

# Learned models
delivery_days_model = _job(models.delivery_days_model)
low_review_classifier = _job(models.low_review_classifier)

# Geography and audits
build_locations = _job(geography.build_locations)
orphan_customer_zips = _job(geography.orphan_customer_zips)
orphan_seller_zips = _job(geography.orphan_seller_zips)
state_centroids = _job(geography.state_centroids)
state_sales = _job(geography.state_sales)
monthly_state_sales = _job(geography.monthly_state_sales)
daily_zip_sales = _job(geography.daily_zip_sales)
stray_coordinate_audit = _job(audit.stray_coordinate_audit)
referential_integrity_audit = _job(audit.referential_integrity_audit)

# Customers
customer_order_value = _job(customers.customer_order_value)
repeat_customers = _job(customers.repeat_customers)
customer_lifetime_value = _job(customers.customer_lifetime_value)
conversion_rate = _job(customers.conversion_rate)
median_basket_size = _job(customers.median_basket_size)
approx_median_basket_size = _job(customers.approx_median_basket_size)
basket_log_scatter = _job(customers.basket_log_scatter)
approx_daily_distinct_customers = _job(customers.approx_daily_distinct_customers)
customer_cohort_retention = _job(customers.customer_cohort_retention)
customer_repeat_interval = _job(customers.customer_repeat_interval)
customer_rfm_scores = _job(customers.customer_rfm_scores)

# Categories
category_days_at_top = _job(categories.category_days_at_top)
monthly_top_category = _job(categories.monthly_top_category)
categories_bought_together = _job(categories.categories_bought_together)
category_review_scores = _job(categories.category_review_scores)

# Sales
daily_sales = _job(sales.daily_sales)
total_sales = _job(sales.total_sales)
sales_growth = _job(sales.sales_growth)
sales_waterfall = _job(sales.sales_waterfall)
quarterly_sales = _job(sales.quarterly_sales)
quarterly_sales_corrected = _job(sales.quarterly_sales_corrected)
quarterly_sales_by_year = _job(sales.quarterly_sales_by_year)
payment_type_mix = _job(sales.payment_type_mix)
payment_installment_mix = _job(sales.payment_installment_mix)
order_payment_reconciliation = _job(sales.order_payment_reconciliation)
sales_trend_line = _job(sales.sales_trend_line)
sales_forecast = _job(sales.sales_forecast)

# Delivery
delivery_time = _job(delivery.delivery_time)
delivery_forecast_error = _job(delivery.delivery_forecast_error)
median_delivery_time = _job(delivery.median_delivery_time)
approx_delivery_quantiles = _job(delivery.approx_delivery_quantiles)
delivery_time_boxplot = _job(delivery.delivery_time_boxplot)
forecast_error_by_month = _job(delivery.forecast_error_by_month)
seller_delivery_performance = _job(delivery.seller_delivery_performance)
state_delivery_time = _job(delivery.state_delivery_time)
late_delivery_review_impact = _job(delivery.late_delivery_review_impact)

# Orders
overdue_orders = _job(orders.overdue_orders)
order_analysis_table = _stored_job(orders.order_analysis_table, "extracts")
dashboard_sales_cube = _stored_job(orders.dashboard_sales_cube, "extracts")

# Reviews
daily_review_score = _job(reviews.daily_review_score)
daily_score_distribution = _job(reviews.daily_score_distribution)
average_rating = _job(reviews.average_rating)
review_complaint_words = _job(reviews.review_complaint_words)
review_answer_time = _job(reviews.review_answer_time)

# Sellers
seller_sales = _job(sellers.seller_sales)
seller_monthly_top = _job(sellers.seller_monthly_top)
seller_review_scores = _job(sellers.seller_review_scores)
seller_handover_time = _job(sellers.seller_handover_time)
approx_heavy_sellers = _job(sellers.approx_heavy_sellers)

# Shipping
state_freight_flow = _job(shipping.state_freight_flow)
state_freight_flow_corrected = _job(shipping.state_freight_flow_corrected)
top_shipping_routes = _job(shipping.top_shipping_routes)
top_shipping_destinations = _job(shipping.top_shipping_destinations)
state_freight_share = _job(shipping.state_freight_share)
category_freight_share = _job(shipping.category_freight_share)
shipping_distance = _job(shipping.shipping_distance)
shipping_distance_corrected = _job(shipping.shipping_distance_corrected)
zip_weight_flow = _job(shipping.zip_weight_flow)
zip_weight_flow_corrected = _job(shipping.zip_weight_flow_corrected)
zip_shipment_flow = _job(shipping.zip_shipment_flow)
zip_shipment_flow_corrected = _job(shipping.zip_shipment_flow_corrected)
zip_freight_flow = _job(shipping.zip_freight_flow)
zip_freight_flow_corrected = _job(shipping.zip_freight_flow_corrected)
