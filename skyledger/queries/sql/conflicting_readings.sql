SELECT city_name, country, timestamp_utc, count(*) AS copies,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(id) AS kept_id, first(temperature ORDER BY id DESC) AS kept_temperature
FROM {{ observations }}
WHERE timestamp_utc IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT temperature) + bool_or(temperature IS NULL)::INTEGER > 1
