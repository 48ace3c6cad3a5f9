-- Each review's first row, with its times typed.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       try_strptime(
           regexp_extract(COLUMNS('_(timestamp|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
           '%Y-%m-%d %H:%M:%S'
       )
FROM raw_order_reviews
QUALIFY line_no = min(line_no) OVER (PARTITION BY review_id)
