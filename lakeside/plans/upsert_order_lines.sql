-- One row per order line key: the version with the greatest (quantity, unit_price).
SELECT order_id, line_no, product_id, quantity, unit_price, discount, ship_ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no
        ORDER BY quantity DESC NULLS LAST, unit_price DESC NULLS LAST, product_id DESC NULLS LAST,
                 discount DESC NULLS LAST, ship_ts DESC NULLS LAST) AS rn
      FROM order_lines)
WHERE rn = 1
