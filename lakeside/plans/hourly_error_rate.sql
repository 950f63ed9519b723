-- Share of distinct events that are errors per UTC hour.
WITH first_copy AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e AS (SELECT event_id, date_trunc('hour', ts) AS h, coalesce(lower(trim(event_type)) = 'error', false) AS err
      FROM first_copy)
SELECT h AS hour_start, count(*) AS events, count(*) FILTER (WHERE err) AS errors,
       count(*) FILTER (WHERE err) / count(*) AS error_rate
FROM e GROUP BY 1
