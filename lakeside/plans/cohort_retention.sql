-- Customers per first-order month cohort and their activity in later months.
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
  FROM shop_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
j AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, a.customer_id
  FROM a JOIN c ON a.customer_id = c.customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT j.cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers
FROM j JOIN sizes ON j.cohort_month = sizes.cohort_month
GROUP BY 1, 2, 3
