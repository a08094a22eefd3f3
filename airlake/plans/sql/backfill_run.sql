-- with: flat
, sites AS (SELECT DISTINCT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location FROM locations),
raw AS (
    SELECT NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location, "time"
    FROM raw_readings WHERE lon IS NOT NULL AND lat IS NOT NULL
),
held AS (
    SELECT DISTINCT location, TRY_CAST("time" AS BIGINT) // 3600 AS hour FROM raw WHERE regexp_full_match("time", '\s*[+-]?[0-9]+\s*')
),
sent AS (
    SELECT DISTINCT location, TRY_CAST("time" AS BIGINT) // 3600 AS hour
    FROM flat WHERE lon IS NOT NULL AND lat IS NOT NULL AND regexp_full_match("time", '\s*[+-]?[0-9]+\s*')
),
missing AS (
    SELECT location, hour, hour - row_number() OVER (PARTITION BY location ORDER BY hour) AS run
    FROM (SELECT location, unnest(range(446328, 484296)) AS hour FROM sites) ANTI JOIN held USING (location, hour)
)
SELECT location, to_timestamp(min(hour) * 3600) AS gap_start, to_timestamp(max(hour) * 3600) AS gap_end, count(*) AS missing_hours,
    location IN (SELECT location FROM ok) AS answered, count(s.hour) AS filled_hours
FROM missing LEFT JOIN sent s USING (location, hour)
GROUP BY location, run
