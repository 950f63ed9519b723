-- Order lines with exact copies removed.
SELECT DISTINCT * FROM order_lines
