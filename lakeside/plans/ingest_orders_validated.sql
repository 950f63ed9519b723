-- Valid shop_orders rows with cleaned status and upper-case currency.
SELECT o.order_id, o.customer_id, o.order_ts, lower(trim(o.status)) AS status,
       upper(o.currency) AS currency, o.total_amount, o.note
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE lower(trim(o.status)) IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')
  AND o.total_amount IS NOT NULL AND o.total_amount >= 0
