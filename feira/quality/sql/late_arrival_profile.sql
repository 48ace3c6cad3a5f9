SELECT arrival_month, months_back, count(*) AS messages,
       round((100 * sum(count(*)) OVER (PARTITION BY arrival_month ORDER BY months_back)
              / sum(count(*)) OVER (PARTITION BY arrival_month))::DECIMAL(18, 10), 2) AS covered_pct
FROM (
    SELECT DISTINCT update_id, order_id, date_trunc('month', received_at)::DATE AS arrival_month,
           order_purchase_timestamp,
           greatest(date_diff('month', order_purchase_timestamp, received_at), 0)::INT AS months_back
    FROM order_messages
    WHERE received_at IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
GROUP BY arrival_month, months_back
