-- Lines and net line revenue per cleaned category and UTC order month.
SELECT lower(regexp_replace(trim(p.category, E' \t\n\r'), '\s+', ' ', 'g')) AS category,
       CAST(date_trunc('month', o.order_ts) AS DATE) AS month,
       count(*) AS line_count,
       CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - coalesce(l.discount, 0))) AS DECIMAL(38,4))
         AS revenue
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN catalog_products p ON l.product_id = p.product_id
GROUP BY 1, 2
