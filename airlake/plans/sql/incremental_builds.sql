-- with: staged
, builds (build, since, until) AS (
    VALUES (1, TIMESTAMPTZ '0001-01-01 00:00:00+00', TIMESTAMPTZ '2023-01-01 00:00:00+00'),
        (2, TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'),
        (3, TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00'),
        (4, TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '9999-01-01 00:00:00+00')
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY build, location, lon, lat, "time"
-- with: preference
            ) AS rn
    FROM raw_keyed JOIN builds ON loaded_at < until
),
tables AS (
    SELECT build, concat_ws('-', location, lon, lat, "time") AS id, floor(epoch / 86400.0) AS day,
        ROW(aqi_int, co, "no", no2, o3, so2, pm2_5, pm10, nh3) AS reading
    FROM versions WHERE rn = 1
),
changes AS (
    SELECT t.build, t.day, p.id IS NULL AS is_new, p.id IS NOT NULL AND t.reading IS DISTINCT FROM p.reading AS is_changed
    FROM tables t LEFT JOIN tables p ON p.id = t.id AND p.build = t.build - 1
)
SELECT b.build,
    (SELECT count(*) FROM raw_readings r WHERE r.loaded_at >= b.since AND r.loaded_at < b.until) AS raw_rows,
    count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (is_changed) AS updated,
    count(DISTINCT coalesce(c.day, -1e9)) FILTER (is_new OR is_changed) AS changed_days,
    count(c.build) AS fact_rows
FROM builds b LEFT JOIN changes c ON c.build = b.build
GROUP BY b.build, b.since, b.until
