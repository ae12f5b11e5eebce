SELECT * FROM {{ observations }}
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMP '2024-03-09 12:00:00'
