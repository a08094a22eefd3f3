WITH r AS (
    SELECT *,
        NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
        TRY_CAST(NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 3), '') AS BIGINT) AS ie
    FROM raw_readings
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND "time" IS NOT NULL
)
SELECT location, lon, lat, "time", count(*) AS copies, count(DISTINCT ie) AS batches, count(DISTINCT source_file) AS files,
    count(DISTINCT (coalesce(aqi, '<null>'), coalesce(CAST(co AS VARCHAR), '<null>'), coalesce(CAST("no" AS VARCHAR), '<null>'),
        coalesce(CAST(no2 AS VARCHAR), '<null>'), coalesce(CAST(o3 AS VARCHAR), '<null>'), coalesce(CAST(so2 AS VARCHAR), '<null>'),
        coalesce(CAST(pm2_5 AS VARCHAR), '<null>'), coalesce(CAST(pm10 AS VARCHAR), '<null>'), coalesce(CAST(nh3 AS VARCHAR), '<null>'))) > 1 AS conflicting
FROM r
GROUP BY location, lon, lat, "time"
HAVING count(*) > 1
