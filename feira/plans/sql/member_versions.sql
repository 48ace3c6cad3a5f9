-- The versions of all customers, sellers and products, with the tracked values as one list.
WITH states (entity, member_id, valid_from, tracked) AS (
    SELECT 'customer', customer_id, TIMESTAMP '2016-01-01',
           [customer_zip_code_prefix, customer_city, customer_state]
    FROM clean_customers
    UNION ALL
    SELECT 'seller', seller_id, TIMESTAMP '2016-01-01',
           [seller_zip_code_prefix, seller_city, seller_state]
    FROM clean_sellers
    UNION ALL
    SELECT 'product', product_id, TIMESTAMP '2016-01-01',
           [product_category_name, product_weight_g::TEXT]
    FROM clean_products
    UNION ALL
    SELECT entity, entity_id, changed_at,
           if(
               entity = 'product',
               [ifnull(product_category_name, 'sin_categoria'), ifnull(product_weight_g, 0)::TEXT],
               [
                   zip_code_prefix,
                   regexp_replace(lower(city), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                   upper(state)
               ]
           )
    FROM dimension_changes
    WHERE changed_at > TIMESTAMP '2016-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, entity_id, changed_at ORDER BY change_id DESC
    )
)
SELECT *,
       lead(valid_from, 1, TIMESTAMP '9999-12-31')
           OVER (PARTITION BY entity, member_id ORDER BY valid_from) AS valid_to,
       valid_from = max(valid_from) OVER (PARTITION BY entity, member_id) AS is_current
FROM (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY entity, member_id ORDER BY valid_from)
)
