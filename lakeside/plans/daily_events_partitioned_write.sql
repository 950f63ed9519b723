-- Distinct events per UTC event day.
SELECT CAST(ts AS DATE) AS event_day, count(DISTINCT event_id) AS event_count FROM app_events GROUP BY 1
