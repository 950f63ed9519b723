-- Orders and stored amount per cleaned status and UTC month.
SELECT lower(trim(status)) AS status, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS amount_sum
FROM shop_orders GROUP BY 1, 2
