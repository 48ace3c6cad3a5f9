SELECT year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month,
       count(*) AS placed,
       count(*) FILTER (stage >= 1) AS approved,
       count(*) FILTER (stage >= 2) AS shipped,
       count(*) FILTER (stage = 3) AS delivered,
       count(*) FILTER (is_lost) AS lost,
       round(avg(if(stage = 3 AND NOT is_lost, 100, 0))::DECIMAL(18, 10), 2) AS conversion_pct
FROM (
    SELECT order_purchase_timestamp,
           (order_status IN ('canceled', 'unavailable')) IS TRUE AS is_lost,
           CASE WHEN order_delivered_customer_date IS NOT NULL THEN 3
                WHEN order_delivered_carrier_date IS NOT NULL THEN 2
                WHEN order_approved_at IS NOT NULL THEN 1
                ELSE 0 END AS stage
    FROM latest_order_states
    WHERE order_purchase_timestamp IS NOT NULL
)
GROUP BY ALL
