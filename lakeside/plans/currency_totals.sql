-- Orders and amount per currency code, case variants merged.
SELECT upper(trim(currency)) AS currency, count(*) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS amount_sum,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_amounts
FROM shop_orders GROUP BY 1
