-- Support, confidence and lift of product pairs bought together in at least five orders.
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0 AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM op),
p AS (SELECT product_id, count(*) AS orders FROM op GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
  FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, order_count,
       order_count / baskets AS support,
       order_count / pa.orders AS confidence_a_to_b,
       order_count / pb.orders AS confidence_b_to_a,
       order_count * baskets / (pa.orders * pb.orders) AS lift
FROM pairs, n, p pa, p pb
WHERE pa.product_id = product_a AND pb.product_id = product_b
