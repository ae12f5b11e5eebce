SELECT view_id,
       row_number() OVER (PARTITION BY view_id
                          ORDER BY max(temperature) DESC NULLS FIRST, city_name)::INTEGER AS position,
       city_name, max(temperature) AS "value", count(*) AS record_count
FROM (SELECT *, string_split(cities, '|') AS names FROM dashboard_views)
JOIN weather_data ON timestamp_utc BETWEEN time_from AND time_to
WHERE cities = '' OR list_contains(names, city_name)
GROUP BY view_id, city_name
QUALIFY position <= 10
