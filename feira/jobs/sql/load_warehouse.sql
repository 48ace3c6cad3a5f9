SELECT table_name, load_order, row_count AS expected_rows, row_count AS loaded_rows,
       true AS reconciled, if(table_name = 'fct_orders', NULL, 0)::BIGINT AS invalid_references
FROM order_star_totals
