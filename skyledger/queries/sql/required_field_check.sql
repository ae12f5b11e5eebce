WITH texts AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', '', COLUMNS(*)::VARCHAR)
               AS "\0"
    FROM weather_data
), missing AS (
    UNPIVOT (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) AS "\0" FROM texts)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_count
), blank AS (
    UNPIVOT (SELECT count(if(trim(COLUMNS(*), ' ') = '', 1, NULL)) AS "\0" FROM texts)
    ON COLUMNS(*) INTO NAME column_name VALUE blank_count
)
SELECT column_name,
       column_name IN ('id', 'city_name', 'country', 'latitude', 'longitude') AS required,
       total_rows, null_count, blank_count,
       (total_rows - null_count - blank_count) / nullif(total_rows, 0) AS filled_share,
       NOT required OR null_count + blank_count = 0 AS passed
FROM missing JOIN blank USING (column_name)
