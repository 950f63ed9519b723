-- Kaplan-Meier estimate of the days until a product is bought again, per category.
WITH p AS (SELECT DISTINCT customer_id, product_id, bought_ts FROM store_purchases WHERE customer_id IS NOT NULL),
n AS (SELECT *, lead(bought_ts) OVER (PARTITION BY customer_id, product_id ORDER BY bought_ts) AS again FROM p),
i AS (
  SELECT lower(regexp_replace(trim(c.category, E' \t\n\r'), '\s+', ' ', 'g')) AS category, again IS NOT NULL AS ended,
         (epoch_us(coalesce(again, (SELECT max(bought_ts) FROM store_purchases))) - epoch_us(bought_ts)) // 86400000000 AS days
  FROM n JOIN catalog_products c USING (product_id)),
d AS (SELECT category, days, count(*) AS n, count(*) FILTER (ended) AS repurchases FROM i GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY category ORDER BY days DESC) AS at_risk FROM d)
SELECT category, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, repurchases,
       product(1 - repurchases / at_risk) OVER (PARTITION BY category ORDER BY days) AS survival
FROM r WHERE repurchases > 0
