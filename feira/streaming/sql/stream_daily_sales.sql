SELECT order_purchase_timestamp::DATE AS purchase_date, count(*) AS total_orders,
       coalesce(sum(items), 0)::BIGINT AS total_items_sold,
       coalesce(sum(prices + freight), 0) AS total_revenue
FROM clean_orders
LEFT JOIN order_totals USING (order_id)
WHERE purchase_date IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
