SELECT row_number() OVER (ORDER BY line_no) AS seller_key,
       seller_id, seller_zip_code_prefix,
       regexp_replace(lower(seller_city), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           AS seller_city,
       upper(seller_state) AS seller_state,
       coalesce(region, 'Desconocido') AS seller_region
FROM raw_sellers
LEFT JOIN state_regions ON state = upper(seller_state)
WHERE line_no IN (SELECT min(line_no) FROM raw_sellers GROUP BY seller_id)
