WITH ranked AS (
    SELECT country, timestamp_utc::DATE AS obs_date,
           row_number() OVER (PARTITION BY country, timestamp_utc::DATE
                              ORDER BY max(temperature) DESC, city_name)::INTEGER AS position,
           city_name, max(temperature) AS max_temperature
    FROM {{ observations }}
    WHERE timestamp_utc IS NOT NULL AND temperature BETWEEN -50 AND 60
    GROUP BY country, timestamp_utc::DATE, city_name
)
SELECT today.*, yesterday.position AS previous_position
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.country = today.country
    AND yesterday.city_name = today.city_name AND yesterday.obs_date = today.obs_date - 1
WHERE today.position <= 10
