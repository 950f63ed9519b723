import pytest

from lakeside.plans import reference_sql, sales

from .compare import assert_same_rows

SALES_JOBS = [
    "revenue_by_region_year", "revenue_rollup", "running_revenue", "top_customers",
    "customer_lifetime_value", "rfm_scores", "top_products_per_category",
    "brand_revenue_by_year", "order_total_reconcile", "orders_by_status_month",
    "currency_totals", "shipping_delay_stats", "cohort_retention", "unmatched_rows",
    "customers_without_reviews", "customers_active_everywhere", "verified_buyer_reviews",
    "order_documents", "category_monthly_revenue", "shipping_sla_by_month", "product_return_rate",
]


@pytest.mark.parametrize("name", SALES_JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(sales, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", SALES_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(sales, name)(spark, odd), reference_sql(name), odd)


def test_flagship_totals_are_exact(spark, sf0001):
    rows = sales.revenue_by_region_year(spark, sf0001).collect()
    assert rows
    assert all(r.revenue.as_tuple().exponent == -4 for r in rows)
