-- Lines shipped on or after their order per UTC order month, with the share shipped within 2, 5 and 10 days.
WITH l AS (
  SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS month, epoch_us(l.ship_ts - o.order_ts) AS d
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE l.ship_ts IS NOT NULL),
s AS (
  SELECT month, count(*) FILTER (WHERE d >= 0) AS shipped_lines, count(*) FILTER (WHERE d < 0) AS early_lines,
         count(*) FILTER (WHERE d >= 0 AND d <= 2 * 86400000000) AS within_2_days,
         count(*) FILTER (WHERE d >= 0 AND d <= 5 * 86400000000) AS within_5_days,
         count(*) FILTER (WHERE d >= 0 AND d <= 10 * 86400000000) AS within_10_days
  FROM l GROUP BY 1)
SELECT *, within_2_days / shipped_lines AS share_2_days, within_5_days / shipped_lines AS share_5_days,
       within_10_days / shipped_lines AS share_10_days
FROM s
