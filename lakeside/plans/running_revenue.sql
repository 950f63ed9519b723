-- Monthly revenue per region, running total and change from the previous month.
WITH m AS (
  SELECT cc.region_name, CAST(date_trunc('month', o.order_ts) AS DATE) AS month,
         CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - coalesce(l.discount, 0)))
              AS DECIMAL(38,4)) AS revenue
  FROM order_lines l
  JOIN shop_orders o ON l.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN country_codes cc ON c.country_id = cc.country_id
  GROUP BY 1, 2)
SELECT region_name, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY region_name ORDER BY month) AS DECIMAL(38,4)) AS running_revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY region_name ORDER BY month) AS DECIMAL(38,4))
         AS change_from_previous
FROM m
