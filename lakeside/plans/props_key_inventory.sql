-- Top-level props keys with their JSON value types; unreadable props as (null, invalid).
WITH p AS (
  SELECT props, CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END AS ok
  FROM app_events),
kv AS (
  SELECT j.key,
         CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                     WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                     WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE lower(j.type) END AS value_type
  FROM (SELECT props FROM p WHERE ok) q, json_each(q.props) j)
SELECT key, value_type, count(*) AS rows FROM kv GROUP BY 1, 2
UNION ALL
SELECT NULL, 'invalid', count(*) FROM p WHERE NOT ok HAVING count(*) > 0
