SELECT 'current' AS layout, * FROM {{ observations }}
UNION ALL BY NAME
SELECT 'v1' AS layout, * FROM weather_data_v1
