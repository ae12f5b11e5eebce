WITH expected AS (
    SELECT DISTINCT city_name, country,
           unnest(range(TIMESTAMP '2024-04-07 12:00:00', TIMESTAMP '2024-04-08 12:00:00',
                        INTERVAL 1 HOUR)) AS hour_start
    FROM cities_config WHERE is_active
), hours AS (
    SELECT city_name, country, hour_start, count(id) AS n
    FROM expected
    LEFT JOIN (SELECT *, date_trunc('hour', timestamp_utc) AS hour_start FROM {{ observations }})
        USING (city_name, country, hour_start)
    GROUP BY ALL
)
SELECT city_name, country, sum(n)::BIGINT AS record_count,
       (count(*) FILTER (n > 0))::INTEGER AS hours_covered,
       min(hour_start) FILTER (n = 0) AS first_missing_hour, hours_covered = 24 AS complete
FROM hours
GROUP BY city_name, country
