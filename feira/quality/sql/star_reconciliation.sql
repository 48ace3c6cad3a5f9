SELECT year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
       count(*) AS orders, count(*) - count(sold) AS orders_without_items,
       sum(order_value) AS order_star_revenue, coalesce(sum(sold), 0) AS item_star_revenue,
       order_star_revenue - item_star_revenue AS revenue_gap,
       count(*) FILTER (order_value <> coalesce(sold, 0)) AS orders_with_gap,
       coalesce(sum(paid), 0) AS payments,
       count(*) FILTER (coalesce(paid, 0) < order_value) AS underpaid_orders,
       count(*) FILTER (paid > order_value) AS overpaid_orders
FROM admitted_orders
LEFT JOIN (SELECT order_id, sum(item_value) AS sold FROM admitted_items GROUP BY 1) USING (order_id)
GROUP BY 1, 2
