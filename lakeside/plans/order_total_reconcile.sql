-- Orders whose stored total differs from the sum of their line revenue.
WITH s AS (
  SELECT order_id, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - coalesce(discount, 0))) AS line_sum
  FROM order_lines GROUP BY 1)
SELECT o.order_id, o.total_amount,
       CAST(coalesce(s.line_sum, 0) AS DECIMAL(38,4)) AS line_sum,
       CAST(o.total_amount - coalesce(s.line_sum, 0) AS DECIMAL(38,4)) AS difference
FROM shop_orders o LEFT JOIN s ON o.order_id = s.order_id
WHERE o.total_amount IS NOT NULL AND o.total_amount <> coalesce(s.line_sum, 0)
