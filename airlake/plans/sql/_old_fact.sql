WITH raw_keyed AS (
    SELECT
        *,
        NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
        TRY_CAST(NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 3), '') AS BIGINT) AS ingest_end,
        CASE WHEN regexp_full_match(aqi, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(aqi AS BIGINT) END AS aqi_int,
        CASE WHEN regexp_full_match("time", '\s*[+-]?[0-9]+\s*') THEN TRY_CAST("time" AS BIGINT) END AS epoch
    FROM raw_readings
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND "time" IS NOT NULL
),
split AS (SELECT *, ingest_end <= 1735689600 AS is_old FROM raw_keyed),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY is_old, location, lon, lat, "time"
        ORDER BY ingest_end DESC NULLS LAST, aqi_int ASC NULLS LAST,
            co ASC NULLS LAST, "no" ASC NULLS LAST, no2 ASC NULLS LAST, o3 ASC NULLS LAST,
            so2 ASC NULLS LAST, pm2_5 ASC NULLS LAST, pm10 ASC NULLS LAST, nh3 ASC NULLS LAST) AS rn
    FROM split
),
old_fact AS (
    SELECT location, to_timestamp(epoch) AS measurement_time FROM ranked WHERE rn = 1 AND is_old
),
marks AS (
    SELECT location, max(measurement_time) AS mark FROM old_fact GROUP BY location
    UNION ALL
    SELECT NULL, coalesce(max(measurement_time), TIMESTAMPTZ '2020-11-27 00:00:00+00') FROM old_fact
)
