SELECT zip_code_prefix, count(*) AS points,
       median(geolocation_lat::DOUBLE) AS lat, median(geolocation_lng::DOUBLE) AS lng
FROM (
    SELECT DISTINCT
           repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix
               AS zip_code_prefix,
           geolocation_lat, geolocation_lng
    FROM typed_map_points
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
)
WHERE zip_code_prefix IS NOT NULL
GROUP BY ALL
