SELECT unnest([
           'Total Orders', 'Total Revenue', 'Average Order Value', 'Unique Customers',
           'Average Review Score', 'On-Time Delivery Rate'
       ]) AS metric_name,
       unnest([
           count(*)::TEXT,
           'R$ ' || ltrim(format('{:,.2f}', sum(order_value)), '0'),
           'R$ ' || ltrim(round(avg(order_value)::DECIMAL(28, 8), 2)::TEXT, '0'),
           count(DISTINCT customer_id)::TEXT,
           ltrim(round(avg(score)::DECIMAL(18, 10), 2)::TEXT, '0'),
           round(
               (avg(if(is_delayed, 0, 100)) FILTER (order_status = 'delivered'))::DECIMAL(18, 10), 1
           ) || '%'
       ]) AS metric_value,
       unnest(['count', 'currency', 'currency', 'count', 'rating', 'percentage']) AS metric_type
FROM sold_orders
