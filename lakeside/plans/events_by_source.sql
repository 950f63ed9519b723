-- Distinct events per props source and cleaned event type.
WITH first_copy AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e AS (
  SELECT event_id,
    CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.src') = 'VARCHAR'
         THEN json_extract_string(props, '$.src') END AS src,
    lower(trim(event_type)) AS event_type
  FROM first_copy)
SELECT src, event_type, count(*) AS event_count FROM e GROUP BY 1, 2
