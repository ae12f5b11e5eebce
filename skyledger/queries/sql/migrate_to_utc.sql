SELECT * EXCLUDE (created_at),
       coalesce("timestamp" - INTERVAL 330 MINUTE, TIMESTAMP '2024-04-08 12:00:00') AS timestamp_utc,
       created_at
FROM weather_data_v1
