WITH stored AS (
    SELECT city_name, country, temperature, "timestamp", timestamp_utc FROM {{ observations }}
), loaded AS (
    FROM stored
    UNION ALL
    SELECT city_name, country, temperature, "timestamp", timestamp_utc FROM {{ valid_records }}
), stages AS (
    SELECT 'stored' AS stage, * FROM stored
    UNION ALL SELECT 'loaded', * FROM loaded
    UNION ALL SELECT 'cleaned', * FROM loaded
              WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMP '2024-03-09 12:00:00'
), latest AS (
    SELECT stage, city_name,
           CASE WHEN count(timestamp_utc) = count(*) THEN max(timestamp_utc) END AS latest_utc
    FROM stages
    GROUP BY stage, city_name
)
SELECT stage, city_name, country, count(*) AS record_count, avg(temperature) AS avg_temperature,
       min("timestamp") AS first_record, max("timestamp") AS last_record, latest_utc
FROM stages JOIN latest USING (stage, city_name)
GROUP BY ALL
