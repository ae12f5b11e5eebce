WITH marked AS (
    SELECT city_name, country, timestamp_utc,
           if(timestamp_utc <= lag(timestamp_utc) OVER city + INTERVAL 90 MINUTE, 0, 1) AS opens
    FROM {{ observations }}
    WHERE timestamp_utc IS NOT NULL
    WINDOW city AS (PARTITION BY city_name, country ORDER BY timestamp_utc)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY city_name, country ORDER BY timestamp_utc) AS stretch FROM marked
)
SELECT city_name, country, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end,
       count(*) AS record_count
FROM numbered
GROUP BY city_name, country, stretch
