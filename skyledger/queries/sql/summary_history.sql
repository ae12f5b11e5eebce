WITH newest AS (
    SELECT DISTINCT ON (as_of, city_name) as_of, city_name, temperature, humidity
    FROM generate_series(TIMESTAMP '2024-04-01 12:00:00', TIMESTAMP '2024-04-08 12:00:00',
                         INTERVAL 1 HOUR) AS hours(as_of)
    LEFT JOIN {{ observations }} ON timestamp_utc <= as_of
    ORDER BY as_of, city_name, timestamp_utc DESC, id DESC
)
SELECT as_of, count(city_name) AS total_cities, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS avg_humidity
FROM newest
GROUP BY as_of
