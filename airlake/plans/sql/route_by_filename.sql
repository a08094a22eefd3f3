SELECT source_file,
    NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 1), '') AS location,
    TRY_CAST(NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 2), '') AS BIGINT) AS window_start,
    TRY_CAST(NULLIF(regexp_extract(source_file, '^readings_(.*)_([0-9]+)-([0-9]+)\.parquet$', 3), '') AS BIGINT) AS ingest_end,
    count(*) AS rows
FROM raw_readings
GROUP BY source_file
