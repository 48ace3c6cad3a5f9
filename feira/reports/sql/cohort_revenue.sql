SELECT year(first_purchase)::INT AS cohort_year, lowest_month::INT AS cohort_month,
       count(*) AS cohort_size, sum(spent) AS total_revenue,
       round(avg(spent)::DECIMAL(28, 8), 2) AS revenue_per_customer
FROM person_totals
GROUP BY ALL
