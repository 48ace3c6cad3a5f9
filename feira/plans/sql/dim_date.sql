SELECT row_number() OVER (ORDER BY full_date)::INT AS date_key,
       full_date,
       year(full_date)::INT AS year,
       month(full_date)::INT AS month,
       day(full_date)::INT AS day,
       quarter(full_date)::INT AS quarter,
       isodow(full_date)::INT - 1 AS day_of_week,
       dayname(full_date) AS day_name,
       monthname(full_date) AS month_name,
       isodow(full_date) > 5 AS is_weekend,
       week(full_date)::INT AS week_of_year,
       dayofyear(full_date)::INT AS day_of_year,
       'Q' || quarter(full_date) AS quarter_name
FROM purchase_days
