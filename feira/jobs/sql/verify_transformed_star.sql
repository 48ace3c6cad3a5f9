SELECT section, label, value::DOUBLE AS value,
       CASE WHEN section IN ('status', 'payment') OR (section, label) = ('stats', 'delayed_orders')
            THEN 100 * value / (SELECT nullif(count(*), 0) FROM fct_orders) END AS pct
FROM (
    SELECT 'rows' AS section, table_name AS label, row_count AS value FROM order_star_totals
    UNION ALL
    SELECT 'stats',
           unnest([
               'avg_value', 'min_value', 'max_value', 'avg_items', 'avg_delivery_days',
               'avg_review_score', 'delayed_orders'
           ]),
           unnest([
               avg(order_total_value), min(order_total_value), max(order_total_value),
               avg(items_count), avg(delivery_time_days), avg(review_score),
               count(*) FILTER (is_delayed)
           ])
    FROM fct_orders
    UNION ALL
    SELECT 'status', order_status, count(*) FROM fct_orders
    WHERE order_status IS NOT NULL GROUP BY order_status
    UNION ALL (
        SELECT 'payment', payment_type, count(*) FROM fct_orders
        WHERE payment_type IS NOT NULL GROUP BY payment_type ORDER BY 3 DESC, 2 LIMIT 5
    )
)
