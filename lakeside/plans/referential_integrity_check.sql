-- Per foreign-key link: null references, dangling rows and dangling values.
SELECT 'shop_orders.customer_id' AS source, count(*) FILTER (WHERE s.customer_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE s.customer_id IS NOT NULL AND t.customer_id IS NULL) AS dangling_rows,
       count(DISTINCT s.customer_id) FILTER (WHERE s.customer_id IS NOT NULL AND t.customer_id IS NULL) AS dangling_values
FROM shop_orders s LEFT JOIN shop_customers t ON s.customer_id = t.customer_id
UNION ALL
SELECT 'app_events.user_id', count(*) FILTER (WHERE s.user_id IS NULL),
       count(*) FILTER (WHERE s.user_id IS NOT NULL AND t.customer_id IS NULL),
       count(DISTINCT s.user_id) FILTER (WHERE s.user_id IS NOT NULL AND t.customer_id IS NULL)
FROM app_events s LEFT JOIN shop_customers t ON s.user_id = t.customer_id
UNION ALL
SELECT 'review_texts.customer_id', count(*) FILTER (WHERE s.customer_id IS NULL),
       count(*) FILTER (WHERE s.customer_id IS NOT NULL AND t.customer_id IS NULL),
       count(DISTINCT s.customer_id) FILTER (WHERE s.customer_id IS NOT NULL AND t.customer_id IS NULL)
FROM review_texts s LEFT JOIN shop_customers t ON s.customer_id = t.customer_id
UNION ALL
SELECT 'order_lines.order_id', count(*) FILTER (WHERE s.order_id IS NULL),
       count(*) FILTER (WHERE s.order_id IS NOT NULL AND t.order_id IS NULL),
       count(DISTINCT s.order_id) FILTER (WHERE s.order_id IS NOT NULL AND t.order_id IS NULL)
FROM order_lines s LEFT JOIN shop_orders t ON s.order_id = t.order_id
UNION ALL
SELECT 'order_lines.product_id', count(*) FILTER (WHERE s.product_id IS NULL),
       count(*) FILTER (WHERE s.product_id IS NOT NULL AND t.product_id IS NULL),
       count(DISTINCT s.product_id) FILTER (WHERE s.product_id IS NOT NULL AND t.product_id IS NULL)
FROM order_lines s LEFT JOIN catalog_products t ON s.product_id = t.product_id
UNION ALL
SELECT 'review_texts.product_id', count(*) FILTER (WHERE s.product_id IS NULL),
       count(*) FILTER (WHERE s.product_id IS NOT NULL AND t.product_id IS NULL),
       count(DISTINCT s.product_id) FILTER (WHERE s.product_id IS NOT NULL AND t.product_id IS NULL)
FROM review_texts s LEFT JOIN catalog_products t ON s.product_id = t.product_id
UNION ALL
SELECT 'shop_customers.country_id', count(*) FILTER (WHERE s.country_id IS NULL),
       count(*) FILTER (WHERE s.country_id IS NOT NULL AND t.country_id IS NULL),
       count(DISTINCT s.country_id) FILTER (WHERE s.country_id IS NOT NULL AND t.country_id IS NULL)
FROM shop_customers s LEFT JOIN country_codes t ON s.country_id = t.country_id
