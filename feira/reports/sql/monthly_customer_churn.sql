WITH visits AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', purchase_date) AS visit FROM sold_orders
),
months AS (
    SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 MONTH))::DATE AS month_start
    FROM visits
),
standings AS (
    SELECT month_start,
           max(visit) = month_start AS buys,
           min(visit) = month_start AS is_new,
           bool_or(date_diff('month', visit, month_start) BETWEEN 0 AND 5) AS is_in,
           bool_or(date_diff('month', visit, month_start) BETWEEN 1 AND 6) AS was_in
    FROM months JOIN visits ON visit <= month_start
    GROUP BY month_start, customer_unique_id
)
SELECT month_start,
       count(*) FILTER (buys) AS buyers,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (buys AND NOT is_new AND NOT was_in) AS reactivated,
       count(*) FILTER (was_in AND NOT is_in) AS churned,
       count(*) FILTER (is_in) AS base_size,
       churned / nullif(count(*) FILTER (was_in), 0) AS churn_rate
FROM standings
GROUP BY month_start
