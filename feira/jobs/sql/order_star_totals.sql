-- The five tables of the order star in loading order, with their rows and the fact's revenue.
SELECT 'dim_customers' AS table_name, 1 AS load_order, count(*) AS row_count, NULL AS revenue
FROM dim_customers
UNION ALL SELECT 'dim_products', 2, count(*), NULL FROM dim_products
UNION ALL SELECT 'dim_sellers', 3, count(*), NULL FROM dim_sellers
UNION ALL SELECT 'dim_date', 4, count(*), NULL FROM dim_date
UNION ALL SELECT 'fct_orders', 5, count(*), coalesce(sum(order_total_value), 0) FROM fct_orders
