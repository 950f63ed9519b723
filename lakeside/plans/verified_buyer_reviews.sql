-- Share of reviews per language written by a buyer of the reviewed product.
WITH bought AS (
  SELECT DISTINCT o.customer_id, l.product_id
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE l.quantity > 0 AND l.product_id IS NOT NULL AND o.customer_id IS NOT NULL),
r AS (
  SELECT lower(trim(r.lang)) AS lang, b.customer_id IS NOT NULL AS verified
  FROM review_texts r LEFT JOIN bought b
    ON r.customer_id = b.customer_id AND r.product_id = b.product_id)
SELECT lang, count(*) AS reviews, count(*) FILTER (WHERE verified) AS verified,
       count(*) FILTER (WHERE verified) / count(*) AS share
FROM r GROUP BY lang
