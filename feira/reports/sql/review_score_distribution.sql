SELECT rating AS review_score, count(*) AS cantidad,
       round((100 * count(*) / (SELECT count(rating) FROM admitted_items))::DECIMAL(18, 10), 2)
           AS porcentaje
FROM admitted_items
WHERE rating IS NOT NULL
GROUP BY 1
