-- Product pairs contained together in at least five orders.
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0 AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
