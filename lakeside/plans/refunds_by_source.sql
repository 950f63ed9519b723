-- Purchases, refunds and refunded value per props source.
WITH e AS (
  SELECT value, lower(trim(event_type)) AS t,
         CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.src') = 'VARCHAR'
              THEN json_extract_string(props, '$.src') END AS src
  FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT src, count(*) AS purchases, count(*) FILTER (WHERE value < 0) AS refunds,
       coalesce(-sum(value) FILTER (WHERE value < 0), 0.0) AS refunded_value,
       count(*) FILTER (WHERE value < 0) / count(*) AS refund_rate
FROM e WHERE t = 'purchase' AND value IS NOT NULL GROUP BY 1
