WITH purchases AS (
    SELECT customer_unique_id, item_value, purchase_date,
           date_trunc('month', first_purchase)::DATE AS cohort_start,
           date_diff('month', first_purchase, purchase_date) AS months_since
    FROM admitted_items JOIN person_totals USING (customer_unique_id)
),
grid AS (
    SELECT cohort_start, count(DISTINCT customer_unique_id) AS cohort_size,
           unnest(generate_series(
               date_diff('month', cohort_start, (SELECT max(purchase_date) FROM purchases))
           ))::INT AS months_since
    FROM purchases GROUP BY cohort_start
),
months AS (
    SELECT cohort_start, months_since::INT AS months_since, cohort_size,
           count(DISTINCT customer_unique_id) AS active_customers,
           coalesce(sum(item_value), 0) AS revenue
    FROM grid LEFT JOIN purchases USING (cohort_start, months_since) GROUP BY ALL
)
SELECT *, 100 * active_customers / cohort_size AS retention_pct,
       sum(revenue) OVER (PARTITION BY cohort_start ORDER BY months_since) / cohort_size
           AS lifetime_value
FROM months
