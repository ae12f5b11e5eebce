SELECT city_name FROM weather_data GROUP BY city_name ORDER BY city_name
