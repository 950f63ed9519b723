-- Per product: reviews, rated reviews, mean rating and count per star.
SELECT product_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
  count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
  count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
  count(*) FILTER (WHERE rating = 5) AS stars_5
FROM review_texts GROUP BY 1
