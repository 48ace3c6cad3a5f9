SELECT CASE WHEN bought > 5 THEN 'Más de 5 compras'
            WHEN bought > 2 THEN '3-5 compras'
            WHEN bought > 1 THEN 'Dos compras'
            ELSE 'Una compra' END AS customer_segment,
       count(*) AS num_customers,
       round(avg(spent)::DECIMAL(28, 8), 2) AS avg_lifetime_value, sum(spent) AS total_revenue,
       round((100 * count(*) / (SELECT count(*) FROM person_totals))::DECIMAL(18, 10), 2)
           AS pct_customers
FROM person_totals
GROUP BY 1
