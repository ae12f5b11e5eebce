SELECT * REPLACE (timezone('UTC', timestamp_utc) AS timestamp_utc) FROM weather_data
