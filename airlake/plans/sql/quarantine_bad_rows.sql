WITH checked AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(aqi, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(aqi AS BIGINT) END AS aqi_int,
        concat_ws(',',
            CASE WHEN lon IS NULL OR lat IS NULL OR "time" IS NULL THEN 'null_key' END,
            CASE WHEN NOT coalesce(regexp_full_match("time", '\s*[+-]?[0-9]+\s*'), false) THEN 'bad_time' END,
            CASE WHEN TRY_CAST(lon AS DOUBLE) IS NULL OR TRY_CAST(lat AS DOUBLE) IS NULL THEN 'bad_coord' END,
            CASE WHEN NOT coalesce(regexp_full_match(aqi, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(aqi AS BIGINT) BETWEEN 1 AND 5, false) THEN 'bad_aqi' END,
            CASE WHEN coalesce(co, "no", no2, o3, so2, pm2_5, pm10, nh3) IS NULL THEN 'no_values' END
        ) AS reasons
    FROM raw_readings
)
SELECT
    source_file,
    NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
    loaded_at, lon, lat, aqi, "time", reasons
FROM checked
WHERE reasons <> ''
