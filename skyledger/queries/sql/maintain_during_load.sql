SELECT 'stored' AS source, id AS origin_id, city_name, country, temperature, humidity,
       "timestamp", timestamp_utc
FROM {{ maintained_rows }}
WHERE fate = 'kept'
UNION ALL
SELECT 'loaded', record_id, city_name, country, temperature, humidity, "timestamp", timestamp_utc
FROM {{ valid_records }}
