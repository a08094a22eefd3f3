-- with: staged
, timed AS (
    SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch / 86400.0) AS INTEGER) AS DATE) AS "date" FROM raw_keyed WHERE epoch IS NOT NULL
),
known AS (
    SELECT 'first' AS report, * FROM timed WHERE epoch_us(loaded_at) < (date_diff('day', DATE '1970-01-01', "date") + 7) * 86400000000
    UNION ALL SELECT 'current', * FROM timed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report, location, lon, lat, "time"
-- with: preference
            ) AS rn
    FROM known
),
readings AS (
    FROM (SELECT report, "date", location, co, "no", no2, o3, so2, pm2_5, pm10, nh3 FROM ranked WHERE rn = 1)
    UNPIVOT (v FOR pollutant IN (co, "no", no2, o3, so2, pm2_5, pm10, nh3))
)
SELECT "date", location, pollutant,
    avg(v) FILTER (report = 'first') AS first_avg, avg(v) FILTER (report = 'current') AS current_avg,
    count(v) FILTER (report = 'first') AS first_n, count(v) FILTER (report = 'current') AS current_n
FROM readings WHERE v IS NOT NULL
GROUP BY "date", location, pollutant
