WITH r AS (
    SELECT source_file, loaded_at,
        NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
        TRY_CAST("time" AS BIGINT) AS t
    FROM raw_readings
    WHERE regexp_full_match("time", '\s*[+-]?[0-9]+\s*')
),
late AS (
    SELECT *, max(t) OVER (
        PARTITION BY location ORDER BY loaded_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_max
    FROM r
)
SELECT location, count(*) AS late_rows, count(DISTINCT source_file) AS late_files, max(prev_max - t) AS max_behind_seconds
FROM late
WHERE t < prev_max
GROUP BY location
