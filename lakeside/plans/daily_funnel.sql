-- Per UTC day: users who viewed, then added to cart, then purchased that day.
WITH first_copy AS (SELECT * FROM app_events WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
e AS (
  SELECT event_id, user_id, ts, lower(trim(event_type)) AS t, CAST(ts AS DATE) AS d
  FROM first_copy WHERE user_id IS NOT NULL),
v AS (SELECT user_id, d, min(ts) AS fv FROM e WHERE t = 'view' GROUP BY 1, 2),
c AS (SELECT e.user_id, e.d, min(e.ts) AS fc FROM e JOIN v ON e.user_id = v.user_id AND e.d = v.d
      WHERE e.t = 'add_to_cart' AND e.ts >= v.fv GROUP BY 1, 2),
b AS (SELECT DISTINCT e.user_id, e.d FROM e JOIN c ON e.user_id = c.user_id AND e.d = c.d
      WHERE e.t = 'purchase' AND e.ts >= c.fc)
SELECT v.d AS event_day, count(*) AS viewers, count(c.fc) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c ON v.user_id = c.user_id AND v.d = c.d
       LEFT JOIN b ON v.user_id = b.user_id AND v.d = b.d
GROUP BY 1
