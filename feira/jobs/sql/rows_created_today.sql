SELECT 'dim_customers' AS tabla, count(*) AS creados_hoy
FROM dim_customers_history WHERE valid_from > TIMESTAMP '2016-01-01'
UNION ALL
SELECT 'dim_products', count(*) FROM dim_products_history WHERE valid_from > TIMESTAMP '2016-01-01'
UNION ALL
SELECT 'fct_orders', count(*)
FROM fct_orders_incremental_merge ANTI JOIN fct_orders USING (order_id)
