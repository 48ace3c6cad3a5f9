-- Without the key, which is dealt in no fixed order.
SELECT typed_map_points.*, coalesce(region, 'Desconocido') AS geolocation_region
FROM typed_map_points
LEFT JOIN state_regions ON state = upper(geolocation_state)
