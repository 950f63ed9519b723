-- Distinct order lines of known orders, with -1 for unknown customers and products.
SELECT l.order_id, l.line_no, CAST(o.order_ts AS DATE) AS order_date,
       coalesce(c.customer_id, -1) AS customer_key, coalesce(p.product_id, -1) AS product_key,
       upper(trim(o.currency, E' \t\n\r')) AS currency, l.quantity,
       CAST(CAST(l.quantity AS DECIMAL(10, 0)) * l.unit_price * (1 - coalesce(l.discount, 0)) AS DECIMAL(38, 4)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN catalog_products p ON p.product_id = l.product_id
