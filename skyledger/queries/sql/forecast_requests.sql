SELECT city_key,
       '/v1/forecast?latitude=' || latitude || '&longitude=' || longitude
       || '&current=temperature_2m,relative_humidity_2m,apparent_temperature,is_day,precipitation,'
       || 'rain,showers,snowfall,weather_code,cloud_cover,pressure_msl,surface_pressure,'
       || 'wind_speed_10m,wind_direction_10m,wind_gusts_10m'
       || '&daily=sunrise,sunset,uv_index_max&timezone=' || timezone || '&forecast_days=1' AS endpoint
FROM {{ resolve_locations }}
