SELECT product_id,
       coalesce(product_category_name, 'sin_categoria') AS product_category_name,
       coalesce(COLUMNS('_(lenght|qty|g|cm)$'), 0)
FROM first_products
