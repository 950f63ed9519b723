-- Net line revenue and line count per customer region and UTC order year.
SELECT cc.region_name,
       CAST(year(o.order_ts) AS INTEGER) AS order_year,
       count(*) AS line_count,
       CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - coalesce(l.discount, 0)))
            AS DECIMAL(38,4)) AS revenue
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN country_codes cc ON c.country_id = cc.country_id
GROUP BY 1, 2
