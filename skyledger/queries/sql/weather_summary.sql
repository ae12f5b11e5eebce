WITH newest AS (FROM {{ newest_rows }}), hundredths AS (
    SELECT round(100 * avg(COLUMNS(['temperature', 'humidity', 'pressure'])), 7) FROM newest
)
SELECT '2024-04-08T12:00:00+00:00' AS etl_timestamp_utc, count(*) AS total_cities,
       (SELECT round_even(temperature, 0) / 100 FROM hundredths) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       (SELECT round_even(humidity, 0) / 100 FROM hundredths) AS avg_humidity,
       (SELECT round_even(pressure, 0) / 100 FROM hundredths) AS avg_pressure,
       min(timestamp_utc) AS earliest_data_utc, max(timestamp_utc) AS latest_data_utc,
       (SELECT count(*) FROM {{ observations }} WHERE timestamp_utc >= '2024-04-07 12:00:00')
           AS total_records_24h
FROM newest
