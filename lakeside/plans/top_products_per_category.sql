-- The five products with the highest net line revenue per cleaned category.
WITH r AS (
  SELECT product_id,
         CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - coalesce(discount, 0))) AS DECIMAL(38,4)) AS revenue
  FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT lower(regexp_replace(trim(p.category, E' \t\n\r'), '\s+', ' ', 'g')) AS category,
         p.product_id, p.product_name, r.revenue
  FROM r JOIN catalog_products p ON r.product_id = p.product_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM j)
SELECT category, rank, product_id, product_name, revenue FROM ranked WHERE rank <= 5
