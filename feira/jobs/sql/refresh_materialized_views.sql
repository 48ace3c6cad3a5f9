-- Without the seconds taken.
SELECT view_name, row_number() OVER (ORDER BY view_name) AS refresh_order, row_count, revenue
FROM (
    SELECT 'mv_customer_recurrence', count(*), coalesce(sum(total_revenue), 0)
    FROM mv_customer_recurrence
    UNION ALL
    SELECT 'mv_delivery_analysis', count(*), NULL FROM mv_delivery_analysis
    UNION ALL
    SELECT 'mv_executive_dashboard', count(*), NULL FROM mv_executive_dashboard
    UNION ALL
    SELECT 'mv_payment_analysis', count(*), coalesce(sum(total_revenue), 0) FROM mv_payment_analysis
    UNION ALL
    SELECT 'mv_product_categories', count(*), coalesce(sum(total_revenue), 0)
    FROM mv_product_categories
    UNION ALL
    SELECT 'mv_sales_by_month', count(*), coalesce(sum(total_revenue), 0) FROM mv_sales_by_month
    UNION ALL
    SELECT 'mv_sales_by_region', count(*), coalesce(sum(total_revenue), 0) FROM mv_sales_by_region
    UNION ALL
    SELECT 'mv_seller_performance', count(*), coalesce(sum(total_revenue), 0)
    FROM mv_seller_performance
    UNION ALL
    SELECT 'mv_top_products', count(*), coalesce(sum(total_revenue), 0) FROM mv_top_products
) AS stored (view_name, row_count, revenue)
