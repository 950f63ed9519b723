-- Typed app events: cleaned type, UTC day and integer k; unreadable props dropped.
WITH v AS (
  SELECT *, CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END AS ok
  FROM app_events)
SELECT event_id, ts, received_at, user_id, lower(trim(event_type)) AS event_type,
       CAST(ts AS DATE) AS event_day, value,
       CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k
FROM v WHERE ok
