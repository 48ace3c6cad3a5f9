WITH RECURSIVE reached (person, other) AS (
    SELECT customer_unique_id, customer_unique_id FROM raw_customers
    UNION
    SELECT person, there.customer_unique_id
    FROM reached
    JOIN raw_customers AS here ON here.customer_unique_id = other
    JOIN raw_customers AS there USING (customer_id)
),
grouped AS (SELECT person AS customer_unique_id, min(other) AS group_id FROM reached GROUP BY ALL)
SELECT DISTINCT customer_unique_id, group_id,
       count(DISTINCT customer_unique_id) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT customer_id) OVER (PARTITION BY group_id) AS group_accounts
FROM grouped
JOIN raw_customers USING (customer_unique_id)
