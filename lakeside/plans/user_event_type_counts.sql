-- Distinct events per user and cleaned event type.
WITH first_copy AS (SELECT * FROM app_events WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e AS (SELECT event_id, user_id, lower(trim(event_type)) AS t FROM first_copy WHERE user_id IS NOT NULL)
SELECT user_id,
  count(*) FILTER (WHERE t = 'view') AS "view", count(*) FILTER (WHERE t = 'click') AS click,
  count(*) FILTER (WHERE t = 'add_to_cart') AS add_to_cart, count(*) FILTER (WHERE t = 'purchase') AS purchase,
  count(*) FILTER (WHERE t = 'signup') AS signup, count(*) FILTER (WHERE t = 'error') AS "error",
  count(*) AS total_events
FROM e GROUP BY 1
