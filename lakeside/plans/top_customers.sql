-- The ten customers with the highest net line revenue.
WITH r AS (
  SELECT o.customer_id,
         CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - coalesce(l.discount, 0)))
              AS DECIMAL(38,4)) AS revenue
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL
  GROUP BY 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
         customer_id, revenue FROM r)
SELECT rank, ranked.customer_id, c.customer_name, revenue
FROM ranked LEFT JOIN shop_customers c ON ranked.customer_id = c.customer_id
WHERE rank <= 10
