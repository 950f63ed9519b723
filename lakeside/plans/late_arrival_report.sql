-- Per event day: events, events over an hour late, worst delay in seconds.
WITH first_copy AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e AS (SELECT event_id, ts, received_at AS r FROM first_copy)
SELECT CAST(ts AS DATE) AS event_day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(r - ts) > 3600000000) AS late_events,
       CAST(floor(max(epoch_us(r - ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1
