-- DuckDB lets trailing commas, NaN and Infinity pass as JSON, so they are looked for outside strings.
SELECT DISTINCT response_id, run_at, city_key, TRY_CAST(body AS JSON) AS document
FROM forecast_responses
WHERE status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
  AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
