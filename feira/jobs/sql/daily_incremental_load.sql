WITH known_at_mark AS (
    SELECT * FROM order_messages
    WHERE received_at <= (
        SELECT max(start_time) FROM etl_control WHERE etl_name = 'daily_load' AND status = 'SUCCESS'
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
earlier AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at) FROM known_at_mark
    UNION ALL
    SELECT * EXCLUDE (line_no) FROM clean_orders ANTI JOIN known_at_mark USING (order_id)
),
later AS (SELECT * EXCLUDE (update_id, changed_at) FROM latest_order_states)
SELECT * EXCLUDE (is_new, differs),
       if(is_new, TIMESTAMP '2019-06-01', TIMESTAMP '2016-01-01') AS created_at,
       if(differs, TIMESTAMP '2019-06-01', TIMESTAMP '2016-01-01') AS updated_at,
       CASE WHEN is_new THEN 'inserted' WHEN differs THEN 'updated' ELSE 'unchanged' END AS action
FROM (
    SELECT *, order_id NOT IN (SELECT order_id FROM earlier) AS is_new,
           order_id IN (SELECT order_id FROM (FROM later EXCEPT FROM earlier)) AS differs
    FROM later
)
