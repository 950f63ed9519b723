-- Customer ids with orders but no review.
SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL
EXCEPT
SELECT customer_id FROM review_texts WHERE customer_id IS NOT NULL
