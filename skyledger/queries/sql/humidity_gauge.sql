SELECT city_name, humidity,
       CASE WHEN humidity >= 80 THEN 'red' WHEN humidity >= 60 THEN 'yellow'
            WHEN humidity >= 30 THEN 'green' WHEN humidity < 30 THEN 'blue' END AS band
FROM {{ newest_rows }}
