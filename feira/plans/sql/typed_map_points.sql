SELECT geolocation_zip_code_prefix,
       try_cast(regexp_extract(COLUMNS('_(lat|lng)$'), '^-?\d+(\.\d+)?$') AS DECIMAL(11, 8)),
       geolocation_city, geolocation_state
FROM raw_geolocation
