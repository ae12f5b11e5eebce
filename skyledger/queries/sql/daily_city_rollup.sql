WITH readings AS (
    SELECT DISTINCT ON (city_name, country, read_at) *,
           coalesce(timestamp_utc, "timestamp" - INTERVAL 330 MINUTE) AS read_at
    FROM {{ scan_mixed_history }}
    WHERE read_at IS NOT NULL
    ORDER BY city_name, country, read_at, layout = 'v1', id DESC
), coded AS (
    SELECT *, count(weathercode) OVER (PARTITION BY city_name, country, read_at::DATE, weathercode) AS votes
    FROM readings
)
SELECT city_name, country, read_at::DATE AS obs_date, count(*) AS readings,
       min(temperature) FILTER (temperature BETWEEN -50 AND 60) AS min_temperature,
       max(temperature) FILTER (temperature BETWEEN -50 AND 60) AS max_temperature,
       avg(temperature) FILTER (temperature BETWEEN -50 AND 60) AS avg_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity,
       first(weathercode ORDER BY votes DESC, weathercode DESC) AS main_weathercode
FROM coded
GROUP BY ALL
