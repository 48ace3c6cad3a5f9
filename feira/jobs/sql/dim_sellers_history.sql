-- Without the key, which depends on the order in which changes were merged.
SELECT member_id AS seller_id,
       tracked[1] AS seller_zip_code_prefix,
       tracked[2] AS seller_city,
       tracked[3] AS seller_state,
       coalesce(region, 'Desconocido') AS seller_region,
       valid_from, valid_to, is_current
FROM member_versions
LEFT JOIN state_regions ON state = tracked[3]
WHERE entity = 'seller'
