SELECT row_number() OVER (ORDER BY line_no) AS product_key,
       product_id, product_category_name,
       coalesce(product_category_name_english, 'without_category') AS product_category_name_english,
       COLUMNS('_(lenght|qty|g|cm)$'),
       try_cast(product_length_cm::HUGEINT * product_height_cm * product_width_cm AS BIGINT)
           AS product_volume_cm3,
       CASE WHEN product_weight_g = 0 THEN 'desconocido'
            WHEN product_weight_g < 500 THEN 'pequeno'
            WHEN product_weight_g < 2000 THEN 'mediano'
            ELSE 'grande' END AS product_size
FROM clean_products
JOIN (SELECT product_id, line_no FROM first_products) USING (product_id)
LEFT JOIN raw_category_translation USING (product_category_name)
