-- Net line revenue per trimmed brand for order years 2023 and 2024.
WITH j AS (
  SELECT trim(p.brand) AS brand, year(o.order_ts) AS y,
         CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - coalesce(l.discount, 0)) AS rev
  FROM order_lines l
  JOIN shop_orders o ON l.order_id = o.order_id
  JOIN catalog_products p ON l.product_id = p.product_id)
SELECT brand,
       CAST(coalesce(sum(rev) FILTER (WHERE y = 2023), 0) AS DECIMAL(38,4)) AS revenue_2023,
       CAST(coalesce(sum(rev) FILTER (WHERE y = 2024), 0) AS DECIMAL(38,4)) AS revenue_2024
FROM j GROUP BY brand
