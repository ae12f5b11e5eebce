SELECT country, date_trunc('hour', timestamp_utc) AS hour_start, count(*) AS record_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       count(*) FILTER (temperature NOT BETWEEN -50 AND 60) AS extreme_temperatures,
       extreme_temperatures = 0 AS passed
FROM {{ observations }}
WHERE timestamp_utc IS NOT NULL
GROUP BY 1, 2
