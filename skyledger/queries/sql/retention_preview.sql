WITH periods AS (
    SELECT days_to_keep, TIMESTAMP '2024-04-08 12:00:00' - to_days(days_to_keep) AS cutoff
    FROM (VALUES (7), (14), (30)) AS choices(days_to_keep)
), cities AS (
    SELECT max(coalesce("timestamp", 'infinity')) AS newest FROM weather_data GROUP BY city_name
)
SELECT *,
       (SELECT count(*) FROM weather_data WHERE "timestamp" < cutoff) AS deleted_count,
       (SELECT count(*) FROM weather_data WHERE ("timestamp" < cutoff) IS NOT TRUE) AS kept_count,
       (SELECT count(*) FROM cities WHERE newest < cutoff) AS cities_emptied
FROM periods
