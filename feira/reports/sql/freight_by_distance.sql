SELECT CASE WHEN km >= 2000 THEN '2000+'
            WHEN km >= 1000 THEN '1000-2000'
            WHEN km >= 500 THEN '500-1000'
            WHEN km >= 100 THEN '100-500'
            WHEN km >= 0 THEN '0-100'
            ELSE 'unknown' END AS distance_band,
       count(*) AS num_items, avg(km) AS avg_km, avg(freight_value) AS avg_freight,
       avg(delivery_time_days) AS avg_delivery_days, count(*) FILTER (is_delayed) AS delayed_items
FROM (
    SELECT freight_value, delivery_time_days, is_delayed,
           sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2
               AS haversine,
           2 * 6371 * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, 0))) AS km
    FROM admitted_items
    LEFT JOIN zip_centroids AS a ON a.zip_code_prefix
        = repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix
    LEFT JOIN zip_centroids AS b ON b.zip_code_prefix
        = repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix
)
GROUP BY ALL
