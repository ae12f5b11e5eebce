SELECT record_id, city_name, country,
       TRY_CAST(COLUMNS(['latitude', 'longitude', 'temperature', 'feels_like', 'pressure',
                         'windspeed', 'winddirection', 'visibility', 'uv_index']) AS DOUBLE),
       TRY_CAST(COLUMNS(['humidity', 'cloud_cover', 'weathercode']) AS INTEGER),
       weather_description, trim(sunrise) AS sunrise, trim(sunset) AS sunset, timezone,
       TRY_CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       timezone('UTC', TRY_CAST(timestamp_utc AS TIMESTAMPTZ)) AS timestamp_utc,
       timezone('UTC', run_at) AS created_at
FROM {{ checked_records }}
WHERE reason IS NULL
