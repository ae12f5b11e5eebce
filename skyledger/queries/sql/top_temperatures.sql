SELECT row_number() OVER (ORDER BY max(temperature) DESC NULLS FIRST, city_name)::INTEGER AS position,
       city_name, max(temperature) AS "value"
FROM {{ default_range }}
GROUP BY city_name
QUALIFY position <= 10
