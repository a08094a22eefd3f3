-- with: audit
, values_seen AS (
    SELECT location, CASE WHEN last_ingested_at <> 0 THEN last_ingested_at END AS v FROM ingest_cursor
    UNION ALL
    SELECT location, CASE WHEN status IN ('ok', 'empty') THEN window_end END FROM audited
)
SELECT location, max(v) AS last_ingested_at FROM values_seen GROUP BY location
