-- The ten users with the most distinct events.
WITH first_copy AS (SELECT * FROM app_events WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
c AS (SELECT user_id, count(*) AS event_count FROM first_copy WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY event_count DESC, user_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, user_id, event_count FROM r WHERE rank <= 10
