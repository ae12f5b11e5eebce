SELECT id AS stored_id, * EXCLUDE (id) FROM cities_config
UNION ALL BY NAME
SELECT *, true AS is_active, TIMESTAMP '2024-04-08 12:00:00' AS created_at
FROM default_cities ANTI JOIN cities_config USING (city_name, country)
