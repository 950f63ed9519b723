-- Product dimension with cleaned category and brand.
SELECT product_id, product_name, trim(brand) AS brand,
       lower(regexp_replace(trim(category, E' \t\n\r'), '\s+', ' ', 'g')) AS category,
       list_price, list_price IS NOT NULL AS has_price
FROM catalog_products
