SELECT order_status, count(*) AS count,
       round((100 * count(*) / (SELECT count(*) FROM admitted_orders))::DECIMAL(18, 10), 2)
           AS percentage
FROM admitted_orders
GROUP BY 1
