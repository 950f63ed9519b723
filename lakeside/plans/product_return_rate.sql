-- Units sold, units returned and the return rate per product, over lines whose order exists.
WITH p AS (
  SELECT l.product_id,
         CAST(coalesce(sum(l.quantity) FILTER (WHERE l.quantity > 0), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(-sum(l.quantity) FILTER (WHERE l.quantity < 0), 0) AS BIGINT) AS units_returned
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE l.product_id IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate FROM p
