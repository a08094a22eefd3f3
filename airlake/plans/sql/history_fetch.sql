-- with: flat
, names AS (SELECT DISTINCT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location FROM locations),
usable AS (SELECT location, max(last_ingested_at) AS v FROM ingest_cursor WHERE last_ingested_at <> 0 GROUP BY location),
plan AS (SELECT n.location, coalesce(u.v, 1606780800) AS window_start FROM names n LEFT JOIN usable u ON n.location = u.location)
SELECT location, window_start, CAST(1743465600 AS BIGINT) AS window_end,
    CASE WHEN location IN (SELECT location FROM ok) THEN 200 END AS http_status,
    (SELECT count(*) FROM flat f WHERE f.location = p.location AND TRY_CAST(f."time" AS BIGINT) BETWEEN p.window_start AND 1743465600) AS readings
FROM plan p WHERE window_start < 1743465600
