-- Rows breaking each named data-quality rule.
SELECT 'shop_orders' AS table_name, 'null_customer' AS rule_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS bad_rows, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'shop_orders', 'null_amount', count(*) FILTER (WHERE total_amount IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', 'nonpositive_quantity', count(*) FILTER (WHERE quantity <= 0), count(*) FROM order_lines
UNION ALL SELECT 'order_lines', 'null_ship', count(*) FILTER (WHERE ship_ts IS NULL), count(*) FROM order_lines
UNION ALL SELECT 'app_events', 'null_user', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM app_events
UNION ALL SELECT 'app_events', 'bad_props',
       count(*) FILTER (WHERE props IS NULL OR NOT (CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END)),
       count(*) FROM app_events
UNION ALL SELECT 'review_texts', 'null_rating', count(*) FILTER (WHERE rating IS NULL), count(*) FROM review_texts
UNION ALL SELECT 'review_texts', 'null_body', count(*) FILTER (WHERE body IS NULL), count(*) FROM review_texts
UNION ALL SELECT 'catalog_products', 'null_price', count(*) FILTER (WHERE list_price IS NULL), count(*) FROM catalog_products
UNION ALL SELECT 'shop_customers', 'null_country', count(*) FILTER (WHERE country_id IS NULL), count(*) FROM shop_customers
