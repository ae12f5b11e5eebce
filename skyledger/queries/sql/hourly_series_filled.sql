WITH hours AS (
    SELECT city_name, country, date_trunc('hour', timestamp_utc) AS hour_start,
           avg(temperature) AS temperature, count(*) AS readings
    FROM {{ distinct_readings }}
    WHERE temperature BETWEEN -50 AND 60
    GROUP BY ALL
), steps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER city) AS span,
           lead(temperature) OVER city AS next_temperature
    FROM hours
    WINDOW city AS (PARTITION BY city_name, country ORDER BY hour_start)
)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT city_name, country, hour_start + to_hours(step),
       (temperature * (span - step) + next_temperature * step) / span, 0, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM steps WHERE span <= 7)
