-- Recency, frequency and monetary quintile scores per ordering customer.
WITH per_order AS (
  SELECT order_id, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - coalesce(discount, 0))) AS rev
  FROM order_lines GROUP BY 1),
base AS (
  SELECT o.customer_id,
         CAST(floor(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00' - max(o.order_ts)) / 86400000000) AS INTEGER)
           AS recency_days,
         count(*) AS frequency,
         CAST(coalesce(sum(p.rev), 0) AS DECIMAL(38,4)) AS monetary
  FROM shop_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM base)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) + 1 AS INTEGER) AS r_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) + 1 AS INTEGER) AS f_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) + 1 AS INTEGER) AS m_score
FROM base, n
