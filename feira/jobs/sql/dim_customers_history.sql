-- Without the key, which depends on the order in which changes were merged.
SELECT member_id AS customer_id,
       tracked[1] AS customer_zip_code_prefix,
       tracked[2] AS customer_city,
       tracked[3] AS customer_state,
       coalesce(region, 'Desconocido') AS customer_region,
       valid_from, valid_to, is_current
FROM member_versions
LEFT JOIN state_regions ON state = tracked[3]
WHERE entity = 'customer'
