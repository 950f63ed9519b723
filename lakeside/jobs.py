"""Names of the batch jobs, for the command line and for scheduling tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeside.plans import activity, events, files, graph, journeys, models, quality, reviews, sales, search, store, warehouse

BATCH_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # sales
    "revenue_by_region_year": sales.revenue_by_region_year,
    "revenue_rollup": sales.revenue_rollup,
    "running_revenue": sales.running_revenue,
    "top_customers": sales.top_customers,
    "customer_lifetime_value": sales.customer_lifetime_value,
    "rfm_scores": sales.rfm_scores,
    "top_products_per_category": sales.top_products_per_category,
    "brand_revenue_by_year": sales.brand_revenue_by_year,
    "order_total_reconcile": sales.order_total_reconcile,
    "orders_by_status_month": sales.orders_by_status_month,
    "currency_totals": sales.currency_totals,
    "shipping_delay_stats": sales.shipping_delay_stats,
    "cohort_retention": sales.cohort_retention,
    "unmatched_rows": sales.unmatched_rows,
    "customers_without_reviews": sales.customers_without_reviews,
    "customers_active_everywhere": sales.customers_active_everywhere,
    "verified_buyer_reviews": sales.verified_buyer_reviews,
    "order_documents": sales.order_documents,
    "category_monthly_revenue": sales.category_monthly_revenue,
    "shipping_sla_by_month": sales.shipping_sla_by_month,
    "product_return_rate": sales.product_return_rate,
    # files and data quality
    "file_roundtrip": files.file_roundtrip,
    "profile_columns": quality.profile_columns,
    "duplicate_keys": quality.duplicate_keys,
    "dedup_order_lines": quality.dedup_order_lines,
    "upsert_order_lines": quality.upsert_order_lines,
    "quarantine_bad_lines": quality.quarantine_bad_lines,
    "ingest_orders_validated": quality.ingest_orders_validated,
    "validation_report": quality.validation_report,
    "referential_integrity_check": quality.referential_integrity_check,
    "conform_products": quality.conform_products,
    "customer_dimension": quality.customer_dimension,
    "sales_warehouse_load": warehouse.sales_warehouse_load,
    # app events
    "clean_events": events.clean_events,
    "daily_active_users": events.daily_active_users,
    "approx_daily_active_users": events.approx_daily_active_users,
    "daily_funnel": events.daily_funnel,
    "user_event_type_counts": events.user_event_type_counts,
    "late_arrival_report": events.late_arrival_report,
    "purchase_value_quantiles": events.purchase_value_quantiles,
    "events_by_source": events.events_by_source,
    "hourly_error_rate": events.hourly_error_rate,
    "top_users_by_events": events.top_users_by_events,
    "approx_heavy_users": events.approx_heavy_users,
    "stratified_event_sample": events.stratified_event_sample,
    "latest_per_key": events.latest_per_key,
    "snapshot_diff": events.snapshot_diff,
    "smoothed_values": events.smoothed_values,
    "props_key_inventory": events.props_key_inventory,
    "daily_events_partitioned_write": events.daily_events_partitioned_write,
    "refunds_by_source": events.refunds_by_source,
    "session_summary": events.session_summary,
    "rolling_active_users": activity.rolling_active_users,
    "hourly_event_anomalies": activity.hourly_event_anomalies,
    "order_source_attribution": journeys.order_source_attribution,
    "orders_in_sessions": journeys.orders_in_sessions,
    # store purchases
    "repurchase_survival": store.repurchase_survival,
    "store_purchase_sequences": store.store_purchase_sequences,
    "store_taste_groups": store.store_taste_groups,
    # reviews
    "review_search": search.review_search,
    "clean_reviews": reviews.clean_reviews,
    "word_counts": reviews.word_counts,
    "tfidf_top_terms": reviews.tfidf_top_terms,
    "duplicate_review_bodies": reviews.duplicate_review_bodies,
    "near_duplicate_reviews": reviews.near_duplicate_reviews,
    "product_rating_summary": reviews.product_rating_summary,
    # graph and models
    "copurchase_pairs": graph.copurchase_pairs,
    "copurchase_product_rank": graph.copurchase_product_rank,
    "copurchase_lift": graph.copurchase_lift,
    "product_components": graph.product_components,
    "review_language_detect": models.review_language_detect,
    "review_rating_classifier": models.review_rating_classifier,
    "customer_kmeans_segments": models.customer_kmeans_segments,
    "product_recommendations": models.product_recommendations,
}
