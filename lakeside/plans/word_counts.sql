-- Word frequencies in review bodies per cleaned language.
WITH w AS (
  SELECT lower(trim(lang)) AS lang, unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+')) AS word
  FROM review_texts WHERE lang IS NOT NULL AND body IS NOT NULL)
SELECT lang, lower(word) AS word, count(*) AS word_count FROM w GROUP BY 1, 2
