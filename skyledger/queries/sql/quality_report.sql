SELECT count(*) AS total_records,
       count(*) FILTER (timestamp_utc > '2024-04-08 12:00:00') AS future_records,
       count(*) FILTER (timestamp_utc < '2024-04-01 12:00:00') AS old_records,
       future_records = 0 AS timestamp_passed,
       min(temperature) FILTER (in_last_hour) AS min_temperature,
       max(temperature) FILTER (in_last_hour) AS max_temperature,
       count(*) FILTER (in_last_hour AND temperature NOT BETWEEN -50 AND 60) AS extreme_temperatures,
       extreme_temperatures = 0 AS temperature_passed,
       (timestamp_passed::INTEGER + temperature_passed::INTEGER) || '/2' AS overall_score,
       timestamp_passed AND temperature_passed AS all_passed
FROM (SELECT *, timestamp_utc >= '2024-04-08 11:00:00' AS in_last_hour FROM {{ observations }})
WHERE timestamp_utc >= '2024-04-07 12:00:00'
