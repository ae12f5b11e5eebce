SELECT record_id, timezone('UTC', run_at) AS run_at, reason, column_name, raw_value
FROM {{ checked_records }}
WHERE reason IS NOT NULL
