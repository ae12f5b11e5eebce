FROM {{ weather_analytics }}
