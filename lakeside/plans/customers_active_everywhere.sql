-- Known customers present in orders, app events and reviews.
SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL
INTERSECT
SELECT user_id FROM app_events WHERE user_id IS NOT NULL
INTERSECT
SELECT customer_id FROM review_texts WHERE customer_id IS NOT NULL
INTERSECT
SELECT customer_id FROM shop_customers
