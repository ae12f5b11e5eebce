WITH legacy AS (
    SELECT row_number() OVER () AS line, latitude, longitude,
           "timestamp" - INTERVAL 330 MINUTE AS legacy_utc, temperature AS legacy_temperature
    FROM legacy_weather
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT DISTINCT ON (line) l.* EXCLUDE (line), h.id AS hourly_id, h.timestamp_utc AS hourly_utc,
       h.temperature AS hourly_temperature
FROM legacy l
LEFT JOIN {{ observations }} h ON h.latitude = l.latitude AND h.longitude = l.longitude
    AND h.timestamp_utc BETWEEN legacy_utc - INTERVAL 2 HOUR AND legacy_utc
ORDER BY line, h.timestamp_utc DESC, h.id DESC
