WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM admitted_items)
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together,
       a.orders AS product_orders, b.orders AS other_product_orders,
       count(*) / a.orders AS confidence,
       count(*) / a.orders / (b.orders / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
