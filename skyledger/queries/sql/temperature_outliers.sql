WITH quartiles AS (
    SELECT city_name, country, count(*) AS n,
           list(temperature ORDER BY temperature)[ceil(n / 4)::BIGINT] AS q1,
           list(temperature ORDER BY temperature)[ceil(3 * n / 4)::BIGINT] AS q3
    FROM weather_data
    WHERE temperature BETWEEN -50 AND 60
    GROUP BY city_name, country
), written AS (
    SELECT *, TRY_CAST(temperature::VARCHAR AS DECIMAL(25, 20)) AS t,
           q1::VARCHAR::DECIMAL(25, 20) AS low, q3::VARCHAR::DECIMAL(25, 20) AS high
    FROM weather_data LEFT JOIN quartiles USING (city_name, country)
)
SELECT id, city_name, country, temperature, q1, q3,
       if(temperature BETWEEN -50 AND 60, 'unusual', 'out_of_range') AS reason
FROM written
WHERE temperature NOT BETWEEN -50 AND 60 OR (n >= 24 AND greatest(low - t, t - high) > 3 * (high - low))
