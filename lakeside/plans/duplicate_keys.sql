-- Order line keys stored more than once, with their number of distinct versions.
WITH v AS (
  SELECT order_id, line_no, product_id, quantity, unit_price, discount, ship_ts, count(*) AS n
  FROM order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL
  GROUP BY ALL)
SELECT order_id, line_no, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions
FROM v GROUP BY 1, 2 HAVING sum(n) >= 2
