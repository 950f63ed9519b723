-- Each order with the customer's last event at or before it whose props name a source.
WITH counted AS (
  SELECT event_id, received_at, user_id, ts, json_extract_string(p, '$.src') AS source
  FROM (SELECT *, CASE WHEN json_valid(props) THEN CAST(props AS JSON) END AS p FROM app_events WHERE user_id IS NOT NULL)
  WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.src') = 'VARCHAR'),
touch AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
ranked AS (
  SELECT o.order_id, o.customer_id, o.order_ts, t.event_id, t.ts, t.source,
         row_number() OVER (PARTITION BY o.order_id, o.customer_id, o.order_ts, o.copy ORDER BY t.ts DESC, t.event_id DESC) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS copy FROM shop_orders) o
  LEFT JOIN touch t ON t.user_id = o.customer_id AND t.ts <= o.order_ts)
SELECT order_id, customer_id, order_ts, event_id AS touch_event_id, ts AS touch_ts, source FROM ranked WHERE n = 1
