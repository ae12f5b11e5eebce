WITH steps AS (
    SELECT city_name, country,
           lag(timestamp_utc) OVER (PARTITION BY city_name, country ORDER BY timestamp_utc) AS gap_start,
           timestamp_utc AS gap_end
    FROM {{ distinct_readings }}
)
SELECT *, date_diff('microsecond', gap_start, gap_end) // 1000000 AS gap_seconds
FROM steps
WHERE gap_end > gap_start + INTERVAL 90 MINUTE
