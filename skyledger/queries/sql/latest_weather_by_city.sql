SELECT * EXCLUDE (id, weathercode, sunrise, sunset, timezone, created_at) FROM {{ newest_rows }}
