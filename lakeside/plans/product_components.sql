-- Connected groups of products bought in a common order, labelled by their smallest product.
WITH RECURSIVE op AS (
  SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0 AND product_id IS NOT NULL),
e AS (SELECT DISTINCT a.product_id AS u, b.product_id AS v FROM op a JOIN op b ON a.order_id = b.order_id),
reach(u, v) AS (
  SELECT u, v FROM e
  UNION
  SELECT reach.u, e.v FROM reach JOIN e ON reach.v = e.u),
comp AS (SELECT u AS product_id, min(v) AS component_id FROM reach GROUP BY 1)
SELECT product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
