SELECT strftime(full_date, '%Y%m%d')::INT AS date_key,
       full_date,
       year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name,
       week(full_date)::INT AS week,
       day(full_date)::INT AS day_of_month,
       dayofweek(full_date)::INT AS day_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name,
       isodow(full_date) > 5 AS is_weekend,
       false AS is_holiday,
       ['Verano', 'Otoño', 'Invierno', 'Primavera'][month(full_date) % 12 // 3 + 1] AS season
FROM (
    SELECT full_date FROM purchase_days
    UNION
    SELECT unnest(generate_series(DATE '2016-01-01', DATE '2020-12-31', INTERVAL 1 DAY))::DATE
)
