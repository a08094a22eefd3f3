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
raw_ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY location, lon, lat, "time"
            ORDER BY ingest_end DESC NULLS LAST, aqi_int ASC NULLS LAST,
                co ASC NULLS LAST, "no" ASC NULLS LAST, no2 ASC NULLS LAST, o3 ASC NULLS LAST,
                so2 ASC NULLS LAST, pm2_5 ASC NULLS LAST, pm10 ASC NULLS LAST, nh3 ASC NULLS LAST
        ) AS rn
    FROM raw_keyed
),
staged AS (
    SELECT
        md5(concat_ws('-', location, lon, lat, "time")) AS measurementid,
        location,
        TRY_CAST(lon AS DOUBLE) AS lon,
        TRY_CAST(lat AS DOUBLE) AS lat,
        to_timestamp(epoch) AS measurement_time,
        aqi_int AS aqi,
        CASE aqi_int WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
            WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' ELSE 'EMPTY' END AS aqi_category,
        co, "no", no2, o3, so2, pm2_5, pm10, nh3,
        ingest_end,
        epoch,
        CAST(DATE '1970-01-01' + CAST(floor(epoch / 86400.0) AS INTEGER) AS DATE) AS "date"
    FROM raw_ranked
    WHERE rn = 1
)
