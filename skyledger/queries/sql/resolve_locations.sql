WITH candidates AS (
    SELECT city_name, country, latitude, longitude, timezone, false AS is_default, id
    FROM cities_config WHERE is_active
    UNION ALL
    SELECT city_name, country, latitude, longitude, timezone, true, 0
    FROM default_cities WHERE NOT EXISTS (FROM cities_config WHERE is_active)
)
SELECT DISTINCT ON (city_key) replace(lower(city_name), ' ', '_') AS city_key, * EXCLUDE (id)
FROM candidates
ORDER BY city_key, id DESC, city_name DESC
