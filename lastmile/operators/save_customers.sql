-- Customer saves: required fields, empty optional text stored as NULL.
SELECT customer_id,
       CASE WHEN coalesce(length(trim(customer_name)), 0) = 0 OR coalesce(length(trim(phone_number)), 0) = 0
                 OR coalesce(length(trim(address)), 0) = 0 THEN 'missing_field' ELSE 'saved' END AS code,
       CASE WHEN coalesce(length(trim(customer_name)), 0) = 0 OR coalesce(length(trim(phone_number)), 0) = 0
                 OR coalesce(length(trim(address)), 0) = 0 OR length(trim(email)) > 0 THEN email END AS email,
       CASE WHEN coalesce(length(trim(customer_name)), 0) = 0 OR coalesce(length(trim(phone_number)), 0) = 0
                 OR coalesce(length(trim(address)), 0) = 0 OR length(trim(ward)) > 0 THEN ward END AS ward,
       CASE WHEN coalesce(length(trim(customer_name)), 0) = 0 OR coalesce(length(trim(phone_number)), 0) = 0
                 OR coalesce(length(trim(address)), 0) = 0 OR length(trim(district)) > 0 THEN district END AS district,
       CASE WHEN coalesce(length(trim(customer_name)), 0) = 0 OR coalesce(length(trim(phone_number)), 0) = 0
                 OR coalesce(length(trim(address)), 0) = 0 OR length(trim(city)) > 0 THEN city END AS city,
       CASE WHEN coalesce(length(trim(customer_name)), 0) = 0 OR coalesce(length(trim(phone_number)), 0) = 0
                 OR coalesce(length(trim(address)), 0) = 0 OR length(trim(notes)) > 0 THEN notes END AS notes
FROM (SELECT DISTINCT * FROM customers)
