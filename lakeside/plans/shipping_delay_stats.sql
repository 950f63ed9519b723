-- Per order month: lines, shipped lines, mean delay in hours, early shipments.
SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS month,
       count(*) AS line_count, count(l.ship_ts) AS shipped_lines,
       avg(epoch_us(l.ship_ts - o.order_ts) / 3600000000.0) AS avg_delay_hours,
       count(*) FILTER (WHERE l.ship_ts < o.order_ts) AS early_lines
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY 1
