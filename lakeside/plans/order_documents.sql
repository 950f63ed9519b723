-- One nested record per order with its sorted lines.
WITH l AS (
  SELECT order_id,
         list({'line_no': line_no, 'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price,
               'discount': discount, 'ship_ts': ship_ts}
              ORDER BY line_no NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
                       unit_price NULLS FIRST, discount NULLS FIRST, ship_ts NULLS FIRST) AS lines
  FROM order_lines GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_ts, lower(trim(o.status)) AS status,
       coalesce(l.lines, []) AS lines
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
