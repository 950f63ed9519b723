-- Order lines breaking a rule, with the first rule broken.
SELECT l.*,
  CASE WHEN o.order_id IS NULL THEN 'orphan_order'
       WHEN l.product_id IS NULL THEN 'missing_product'
       WHEN p.product_id IS NULL THEN 'unknown_product'
       WHEN l.quantity = 0 THEN 'zero_quantity'
       WHEN l.ship_ts < o.order_ts THEN 'ship_before_order' END AS reason
FROM order_lines l
LEFT JOIN shop_orders o ON l.order_id = o.order_id
LEFT JOIN catalog_products p ON l.product_id = p.product_id
WHERE o.order_id IS NULL OR l.product_id IS NULL OR p.product_id IS NULL OR l.quantity = 0
   OR l.ship_ts < o.order_ts
