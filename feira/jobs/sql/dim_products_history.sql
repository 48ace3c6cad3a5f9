-- Without the key, which depends on the order in which changes were merged.
SELECT member_id AS product_id,
       tracked[1] AS product_category_name,
       coalesce(product_category_name_english, 'without_category') AS product_category_name_english,
       tracked[2]::INT AS product_weight_g,
       CASE WHEN product_weight_g = 0 THEN 'desconocido'
            WHEN product_weight_g < 500 THEN 'pequeno'
            WHEN product_weight_g < 2000 THEN 'mediano'
            ELSE 'grande' END AS product_weight_category,
       valid_from, valid_to, is_current
FROM member_versions
LEFT JOIN raw_category_translation AS translation ON translation.product_category_name = tracked[1]
WHERE entity = 'product'
