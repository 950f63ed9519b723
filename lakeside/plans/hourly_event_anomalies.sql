-- Each type's hourly count against the median of the same weekday and hour.
WITH e AS (
  SELECT lower(trim(event_type, E' \t\n\r')) AS event_type, date_trunc('hour', ts) AS hour_start
  FROM (SELECT * FROM app_events WHERE event_type IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM e),
n AS (SELECT event_type, hour_start, count(*) AS n FROM e GROUP BY ALL),
c AS (SELECT t.event_type, h.hour_start, coalesce(n.n, 0) AS event_count
      FROM hours h CROSS JOIN (SELECT DISTINCT event_type FROM e) t LEFT JOIN n USING (event_type, hour_start)),
m AS (SELECT *, median(event_count) OVER (PARTITION BY event_type, dayofweek(hour_start), hour(hour_start)) AS expected FROM c),
d AS (SELECT *, median(abs(event_count - expected)) OVER (PARTITION BY event_type, dayofweek(hour_start), hour(hour_start)) AS mad FROM m),
s AS (SELECT *, (event_count - expected) / greatest(1.4826 * mad, sqrt(expected), 1) AS score FROM d)
SELECT hour_start, event_type, event_count, expected, score, abs(score) >= 5 AS is_anomaly FROM s
