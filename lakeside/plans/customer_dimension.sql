-- Customer dimension with country and region; unknown countries kept.
SELECT c.customer_id, c.customer_name, lower(trim(c.segment)) AS segment, c.country_id,
       cc.iso_code, cc.country_name, cc.region_name, c.signup_ts
FROM shop_customers c LEFT JOIN country_codes cc ON c.country_id = cc.country_id
