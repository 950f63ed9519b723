-- Changes in each user's latest event between the snapshots of 2024-01-15 and 2024-01-30.
WITH e1 AS (
  SELECT * FROM app_events WHERE user_id IS NOT NULL AND received_at < TIMESTAMPTZ '2024-01-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e2 AS (
  SELECT * FROM app_events WHERE user_id IS NOT NULL AND received_at < TIMESTAMPTZ '2024-01-30 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
s1 AS (
  SELECT user_id, event_id, ts, event_type, value, props FROM e1
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1),
s2 AS (
  SELECT user_id, event_id, ts, event_type, value, props FROM e2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1)
SELECT 'removed' AS change, * FROM (SELECT * FROM s1 EXCEPT SELECT * FROM s2)
UNION ALL
SELECT 'added', * FROM (SELECT * FROM s2 EXCEPT SELECT * FROM s1)
