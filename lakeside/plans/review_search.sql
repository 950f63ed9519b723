-- BM25 of every review for every product name, by a scan of all reviews.
WITH w AS (
  SELECT review_id, list_transform(regexp_extract_all(body, '[\p{L}\p{Nd}]+'), lambda x : lower(x)) AS words FROM review_texts WHERE body IS NOT NULL),
r AS (SELECT *, len(words) AS l FROM w WHERE len(words) > 0),
s AS (SELECT count(*) AS n, avg(l) AS a FROM r),
f AS (SELECT review_id, l, word, count(*) AS f FROM (SELECT review_id, l, unnest(words) AS word FROM r) GROUP BY ALL),
d AS (SELECT word, count(*) AS d FROM f GROUP BY word),
q AS (SELECT product_id, list_transform(regexp_extract_all(product_name, '[\p{L}\p{Nd}]+'), lambda x : lower(x)) AS name FROM catalog_products),
t AS (
  SELECT product_id, review_id,
         round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM (SELECT DISTINCT product_id, unnest(name) AS word FROM q) JOIN f USING (word) JOIN d USING (word) CROSS JOIN s GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, review_id) AS rank FROM t)
SELECT product_id, CAST(rank AS INTEGER) AS rank, review_id, score,
       contains(' ' || array_to_string(words, ' ') || ' ', ' ' || array_to_string(name, ' ') || ' ') AS is_phrase
FROM b JOIN r USING (review_id) JOIN q USING (product_id) WHERE rank <= 10
