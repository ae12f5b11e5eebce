SELECT city_name, country,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(COLUMNS('^(humidity|pressure|windspeed)$')) AS "avg_\1",
       count(*) AS record_count, min("timestamp") AS first_record, max("timestamp") AS last_record
FROM weather_data
GROUP BY ALL
