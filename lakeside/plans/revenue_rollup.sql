-- Region/year revenue with per-region subtotals and a grand total.
WITH lines AS (
  SELECT cc.region_name, CAST(year(o.order_ts) AS INTEGER) AS order_year,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev
  FROM order_lines l
  JOIN shop_orders o ON l.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN country_codes cc ON c.country_id = cc.country_id)
SELECT 0 AS grouping_level, region_name, order_year, count(*) AS line_count,
       CAST(sum(rev) AS DECIMAL(38,4)) AS revenue FROM lines GROUP BY region_name, order_year
UNION ALL
SELECT 1, region_name, NULL, count(*), CAST(sum(rev) AS DECIMAL(38,4)) FROM lines GROUP BY region_name
UNION ALL
SELECT 2, NULL, NULL, count(*), CAST(sum(rev) AS DECIMAL(38,4)) FROM lines
