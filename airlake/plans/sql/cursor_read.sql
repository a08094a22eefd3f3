WITH names AS (SELECT DISTINCT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location FROM locations),
usable AS (
    SELECT location, max(last_ingested_at) AS v FROM ingest_cursor
    WHERE last_ingested_at IS NOT NULL AND last_ingested_at <> 0 GROUP BY location
)
SELECT n.location, coalesce(u.v, 1606780800) AS last_ingested_at, u.v IS NOT NULL AS has_cursor
FROM names n LEFT JOIN usable u ON n.location = u.location
