-- Each order with the session of its customer that runs at its time.
WITH e AS (
  SELECT user_id, event_id, ts FROM app_events WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > ts - INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS starts
  FROM e),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session FROM g),
s AS (SELECT user_id, session, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events FROM n GROUP BY ALL)
SELECT o.order_id, o.customer_id, o.order_ts, s.first_ts AS session_start, s.events AS session_events,
       CASE WHEN s.session IS NOT NULL THEN (
         SELECT count(*) FROM n WHERE n.user_id = s.user_id AND n.session = s.session AND n.ts <= o.order_ts) END AS events_before
FROM shop_orders o
LEFT JOIN s ON s.user_id = o.customer_id AND o.order_ts >= s.first_ts AND o.order_ts < s.last_ts + INTERVAL 30 MINUTE
