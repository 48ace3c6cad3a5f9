SELECT row_number() OVER (ORDER BY line_no) AS customer_key,
       customer_id, customer_unique_id, customer_zip_code_prefix,
       regexp_replace(lower(customer_city), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           AS customer_city,
       upper(customer_state) AS customer_state,
       coalesce(region, 'Desconocido') AS customer_region
FROM first_customers
LEFT JOIN state_regions ON state = upper(customer_state)
WHERE customer_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
