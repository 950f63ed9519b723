-- Per customer: orders, first and last order time, net line revenue.
WITH per_order AS (
  SELECT order_id, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - coalesce(discount, 0))) AS rev
  FROM order_lines GROUP BY 1),
per_customer AS (
  SELECT o.customer_id, count(*) AS order_count, min(o.order_ts) AS first_order_ts,
         max(o.order_ts) AS last_order_ts, sum(p.rev) AS revenue
  FROM shop_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, coalesce(order_count, 0) AS order_count, first_order_ts, last_order_ts,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM shop_customers c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
