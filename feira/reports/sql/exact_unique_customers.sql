-- The true counts, which approx_unique_customers estimates.
SELECT coalesce(period, 'ALL') AS purchase_month, coalesce(region, 'ALL') AS customer_region,
       count(*) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers
FROM (
    SELECT strftime(purchase_date, '%Y-%m') AS period, customer_region AS region, customer_unique_id
    FROM sold_orders
)
GROUP BY CUBE (period, region)
HAVING total_orders > 0
