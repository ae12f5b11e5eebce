WITH records AS (
    SELECT DISTINCT ON (city_name, country, timestamp_utc) *
    FROM {{ valid_records }}
    WHERE timestamp_utc IS NOT NULL
    ORDER BY city_name, country, timestamp_utc, record_id DESC
), changes AS (
    SELECT r.*, s.id
    FROM records r LEFT JOIN {{ distinct_readings }} s USING (city_name, country, timestamp_utc)
)
SELECT if(id IS NULL, 'inserted', 'updated') AS action, coalesce(id, record_id) AS origin_id,
       city_name, country, timestamp_utc, temperature, humidity, pressure, weathercode
FROM changes
UNION ALL
SELECT 'kept', id, city_name, country, timestamp_utc, temperature, humidity, pressure, weathercode
FROM {{ observations }} ANTI JOIN changes USING (id)
