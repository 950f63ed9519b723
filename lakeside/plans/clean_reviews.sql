-- Reviews with cleaned language and white space; rows without a body dropped.
SELECT review_id, product_id, customer_id, lower(trim(lang)) AS lang, rating, created_ts,
       trim(regexp_replace(body, '\s+', ' ', 'g')) AS body,
       CAST(len(regexp_extract_all(body, '[\p{L}\p{Nd}]+')) AS INTEGER) AS word_count
FROM review_texts WHERE body IS NOT NULL
