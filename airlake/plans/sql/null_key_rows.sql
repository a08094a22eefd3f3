SELECT
    source_file,
    NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
    loaded_at, lon, lat, "time",
    concat_ws(',',
        CASE WHEN lon IS NULL THEN 'lon' END,
        CASE WHEN lat IS NULL THEN 'lat' END,
        CASE WHEN "time" IS NULL THEN 'time' END) AS reason
FROM raw_readings
WHERE lon IS NULL OR lat IS NULL OR "time" IS NULL
