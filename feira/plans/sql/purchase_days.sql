-- Every day from the first to the last purchase.
SELECT unnest(
    generate_series(
        min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY
    )
)::DATE AS full_date
FROM clean_orders
