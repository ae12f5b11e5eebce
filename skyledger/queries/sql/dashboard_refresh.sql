SELECT 'cities' AS panel, city_name AS metric, NULL::TIMESTAMP AS "time", NULL::DOUBLE AS "value",
       NULL::VARCHAR AS label
FROM {{ city_options }}
UNION ALL
SELECT 'temperature', city_name, timestamp_utc, temperature, NULL FROM {{ default_range }}
UNION ALL
SELECT 'humidity', city_name, timestamp_utc, humidity, NULL FROM {{ default_range }}
WHERE humidity IS NOT NULL
UNION ALL
SELECT 'latest', city_name, last_update, temperature, weather_description FROM {{ latest_conditions }}
UNION ALL
(SELECT 'gauge', city_name, NULL, humidity, NULL FROM {{ newest_rows }} ORDER BY city_name LIMIT 1)
UNION ALL
SELECT 'top', city_name, NULL, "value", NULL FROM {{ top_temperatures }}
