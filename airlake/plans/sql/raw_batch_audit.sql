WITH r AS (
    SELECT *,
        TRY_CAST(NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 2), '') AS BIGINT) AS ws,
        TRY_CAST(NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 3), '') AS BIGINT) AS ie,
        CASE WHEN regexp_full_match("time", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST("time" AS BIGINT) END AS t
    FROM raw_readings
)
SELECT source_file,
    NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
    ws AS window_start, ie AS ingest_end,
    count(DISTINCT loaded_at) AS loads,
    count(*) AS rows,
    count(DISTINCT (coalesce(lon, '<null>'), coalesce(lat, '<null>'), coalesce("time", '<null>'))) AS distinct_readings,
    count(*) FILTER (WHERE t IS NULL) AS bad_time,
    count(*) FILTER (WHERE t < ws OR t > ie) AS outside_window,
    min(t) AS min_time, max(t) AS max_time
FROM r
GROUP BY source_file, ws, ie
