-- Groups of reviews whose bodies are byte-identical.
SELECT min(review_id) AS first_review_id, count(*) AS copies, list(review_id ORDER BY review_id) AS review_ids
FROM review_texts WHERE body IS NOT NULL GROUP BY body HAVING count(*) >= 2
