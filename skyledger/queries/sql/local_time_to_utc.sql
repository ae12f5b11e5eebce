-- DuckDB settles a repeated wall time the other way, so the offset of a day earlier is tried first.
WITH readings AS (
    SELECT *, coalesce(zone, 'Asia/Kolkata') AS zone_used,
           timezone(zone_used, "timestamp" - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_earlier_offset
    FROM {{ zoned_rows }}
)
SELECT id, zone_used,
       timezone('UTC', if(timezone(zone_used, by_earlier_offset) = "timestamp",
                          by_earlier_offset, timezone(zone_used, "timestamp"))) AS converted_utc,
       floor(date_diff('microsecond', converted_utc, timestamp_utc) / 1e6)::BIGINT AS error_seconds
FROM readings
