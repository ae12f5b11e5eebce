SELECT city_name,
       coalesce(round(TRY_CAST(temperature::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE, temperature)
           AS temperature,
       humidity,
       coalesce(round(TRY_CAST(windspeed::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE, windspeed)
           AS windspeed,
       weather_description, timestamp_utc AS last_update
FROM {{ newest_rows }}
