-- Distinct users per UTC event day.
SELECT CAST(ts AS DATE) AS event_day, count(DISTINCT user_id) AS active_users
FROM app_events WHERE user_id IS NOT NULL GROUP BY 1
