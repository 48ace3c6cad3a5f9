WITH purchases AS (
    SELECT order_purchase_timestamp::DATE AS day FROM clean_orders
    UNION
    SELECT order_purchase_timestamp::DATE FROM latest_order_states
),
counted (table_name, row_count, delivered_orders, revenue) AS (
    SELECT 'fct_orders', count(*), count(*) FILTER (order_status = 'delivered'),
           coalesce(sum(order_total_value), 0)
    FROM fct_orders_incremental_merge
    UNION ALL
    SELECT 'orders', count(*), count(*) FILTER (order_status = 'delivered'), NULL
    FROM latest_order_states
    UNION ALL SELECT 'dim_customers', count(*), NULL, NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), NULL, NULL FROM dim_products
    UNION ALL SELECT 'dim_sellers', count(*), NULL, NULL FROM dim_sellers
    UNION ALL SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0), NULL, NULL FROM purchases
)
SELECT table_name, row_count, row_count AS statistics_rows, delivered_orders, revenue FROM counted
