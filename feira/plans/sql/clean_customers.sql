SELECT * EXCLUDE (customer_key, customer_region) FROM dim_customers
