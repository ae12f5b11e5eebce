WITH cells AS (
    SELECT record_id, unnest(generate_series(1, 20)) AS place,
           unnest(['city_name', 'country', 'latitude', 'longitude', 'temperature', 'feels_like',
                   'humidity', 'pressure', 'windspeed', 'winddirection', 'visibility', 'uv_index',
                   'cloud_cover', 'weathercode', 'weather_description', 'sunrise', 'sunset',
                   'timezone', 'timestamp', 'timestamp_utc']) AS column_name,
           unnest([city_name, country, latitude, longitude, temperature, feels_like,
                   humidity, pressure, windspeed, winddirection, visibility, uv_index,
                   cloud_cover, weathercode, weather_description, sunrise, sunset,
                   timezone, "timestamp", timestamp_utc]) AS raw_value
    FROM staged_records
), judged AS (
    SELECT *, trim(raw_value, ' ') AS v,
           CASE
               WHEN place <= 4 AND raw_value IS NULL THEN 'missing'
               WHEN place <= 2 AND length(raw_value) > 100 THEN 'too_long'
               WHEN column_name = 'timezone' AND length(raw_value) > 50 THEN 'too_long'
               WHEN raw_value IS NOT NULL AND NOT CASE
                   WHEN column_name IN ('city_name', 'country', 'weather_description', 'timezone')
                       THEN true
                   WHEN column_name IN ('humidity', 'cloud_cover', 'weathercode')
                       THEN regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS INTEGER) IS NOT NULL
                   WHEN column_name IN ('sunrise', 'sunset')
                       THEN regexp_full_match(v, '\d\d:[0-5]\d:[0-5]\d') AND v < '24'
                   WHEN column_name LIKE 'timestamp%'
                       THEN regexp_full_match(v, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?'
                                || if(column_name = 'timestamp', '', '(Z|[+-]\d\d:\d\d)'))
                            AND try_strptime(v[:19], '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                   ELSE regexp_full_match(v, '[-+.\deE]+')
                        AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)
               END THEN 'bad_type'
           END AS reason
    FROM cells
), faults AS (
    SELECT DISTINCT ON (record_id) record_id, reason, column_name, raw_value
    FROM judged
    WHERE reason IS NOT NULL
    ORDER BY record_id, list_position(['missing', 'too_long', 'bad_type'], reason), place
)
SELECT * FROM staged_records LEFT JOIN faults USING (record_id)
