-- Each user's latest event by ts, ties to the larger event_id.
WITH first_copy AS (SELECT * FROM app_events WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e AS (SELECT * FROM first_copy WHERE user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn FROM e)
SELECT user_id, event_id, ts, received_at, event_type, value, props FROM r WHERE rn = 1
