-- The ten terms with the highest summed tf-idf per review language.
WITH d AS (
  SELECT review_id, lower(trim(lang)) AS lang,
         list_transform(regexp_extract_all(body, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS ws
  FROM review_texts WHERE lang IS NOT NULL AND body IS NOT NULL),
sizes AS (SELECT lang, count(*) AS n FROM d GROUP BY 1),
t AS (SELECT lang, review_id, len(ws) AS l, unnest(ws) AS word FROM d),
pd AS (SELECT lang, review_id, word, count(*) / any_value(l) AS tf FROM t GROUP BY 1, 2, 3),
pw AS (SELECT lang, word, sum(tf) AS tf, count(*) AS df FROM pd GROUP BY 1, 2),
s AS (SELECT pw.lang, word, ln(sizes.n / df) * tf AS score FROM pw JOIN sizes ON pw.lang = sizes.lang),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY lang ORDER BY score DESC, word) AS INTEGER) AS rank FROM s)
SELECT lang, rank, word, score FROM r WHERE rank <= 10
