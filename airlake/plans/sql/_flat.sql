WITH ok AS (
    SELECT request_id, location, window_start, window_end AS ingest_end,
        NULLIF(NULLIF(regexp_extract(regexp_extract(body, '"coord"\s*:\s*\{([^{}]*)\}', 1), '"lon"\s*:\s*"?([^",\s}]+)"?', 1), ''), 'null') AS lon,
        NULLIF(NULLIF(regexp_extract(regexp_extract(body, '"coord"\s*:\s*\{([^{}]*)\}', 1), '"lat"\s*:\s*"?([^",\s}]+)"?', 1), ''), 'null') AS lat,
        body
    FROM api_responses
    WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body, '$.list') = 'ARRAY'
),
elements AS (
    SELECT request_id, location, window_start, ingest_end, lon, lat, unnest(CAST(json_extract(body, '$.list') AS JSON[])) AS e
    FROM ok
),
flat AS (
    SELECT request_id, location, ingest_end, lon, lat,
        json_extract_string(e, '$.main.aqi') AS aqi,
        TRY_CAST(json_extract_string(e, '$.components.co') AS DOUBLE) AS co,
        TRY_CAST(json_extract_string(e, '$.components.no') AS DOUBLE) AS "no",
        TRY_CAST(json_extract_string(e, '$.components.no2') AS DOUBLE) AS no2,
        TRY_CAST(json_extract_string(e, '$.components.o3') AS DOUBLE) AS o3,
        TRY_CAST(json_extract_string(e, '$.components.so2') AS DOUBLE) AS so2,
        TRY_CAST(json_extract_string(e, '$.components.pm2_5') AS DOUBLE) AS pm2_5,
        TRY_CAST(json_extract_string(e, '$.components.pm10') AS DOUBLE) AS pm10,
        TRY_CAST(json_extract_string(e, '$.components.nh3') AS DOUBLE) AS nh3,
        json_extract_string(e, '$.dt') AS "time",
        'readings_' || location || '_' || window_start || '-' || ingest_end || '.parquet' AS source_file
    FROM elements
)
