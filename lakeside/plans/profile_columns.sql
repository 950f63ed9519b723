-- Rows, nulls and exact distinct non-null values per column of shop_orders.
SELECT 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count,
       count(DISTINCT order_id) AS distinct_count FROM shop_orders
UNION ALL SELECT 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM shop_orders
UNION ALL SELECT 'order_ts', count(*), count(*) - count(order_ts), count(DISTINCT order_ts) FROM shop_orders
UNION ALL SELECT 'status', count(*), count(*) - count(status), count(DISTINCT status) FROM shop_orders
UNION ALL SELECT 'currency', count(*), count(*) - count(currency), count(DISTINCT currency) FROM shop_orders
UNION ALL SELECT 'total_amount', count(*), count(*) - count(total_amount), count(DISTINCT total_amount) FROM shop_orders
UNION ALL SELECT 'note', count(*), count(*) - count(note), count(DISTINCT note) FROM shop_orders
