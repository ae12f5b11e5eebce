SELECT timezone('UTC', run_at) AS run_at, count(*) - count(reason) AS loaded_records,
       count(reason) AS failed_records, count(*) AS total_records,
       loaded_records / total_records AS success_rate
FROM {{ checked_records }}
GROUP BY 1
