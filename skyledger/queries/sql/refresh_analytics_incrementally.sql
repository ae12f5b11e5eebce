WITH both_tables AS (
    FROM {{ observations }} UNION ALL BY NAME FROM {{ valid_records }}
)
FROM (WITH weather_data AS (FROM both_tables) FROM {{ weather_analytics }})
