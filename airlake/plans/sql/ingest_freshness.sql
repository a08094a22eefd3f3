WITH names AS (SELECT DISTINCT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location FROM locations),
usable AS (
    SELECT location, max(last_ingested_at) AS v FROM ingest_cursor
    WHERE last_ingested_at IS NOT NULL AND last_ingested_at <> 0 GROUP BY location
),
newest AS (
    SELECT NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
        max(TRY_CAST("time" AS BIGINT)) AS newest
    FROM raw_readings
    WHERE regexp_full_match("time", '\s*[+-]?[0-9]+\s*')
    GROUP BY 1
)
SELECT n.location, u.v AS cursor, w.newest, 1743465600 - u.v AS cursor_lag, 1743465600 - w.newest AS data_lag
FROM names n LEFT JOIN usable u ON n.location = u.location LEFT JOIN newest w ON n.location = w.location
