WITH places AS (
    SELECT DISTINCT ON (latitude, longitude) * FROM cities_config ORDER BY latitude, longitude, id DESC
)
SELECT 'main' AS source, city_name, country, timezone, latitude, longitude, temperature, humidity,
       windspeed, winddirection, weathercode, "timestamp", timestamp_utc
FROM {{ observations }}
UNION ALL
SELECT 'legacy', city_name, country, timezone, latitude, longitude, temperature, NULL,
       windspeed, winddirection, weathercode, "timestamp", "timestamp" - INTERVAL 330 MINUTE
FROM legacy_weather JOIN places USING (latitude, longitude)
