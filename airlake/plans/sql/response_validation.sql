WITH ok AS (
    SELECT request_id, location, window_start, window_end, body
    FROM api_responses
    WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body, '$.list') = 'ARRAY'
),
elements AS (
    SELECT request_id, location, window_start, window_end, unnest(CAST(json_extract(body, '$.list') AS JSON[])) AS e
    FROM ok
),
leaves AS (
    SELECT *,
        [json_type(e, '$.dt'), json_type(e, '$.main.aqi'),
         json_type(e, '$.components.co'), json_type(e, '$.components.no'), json_type(e, '$.components.no2'),
         json_type(e, '$.components.o3'), json_type(e, '$.components.so2'), json_type(e, '$.components.pm2_5'),
         json_type(e, '$.components.pm10'), json_type(e, '$.components.nh3')] AS types,
        TRY_CAST(json_extract_string(e, '$.dt') AS BIGINT) AS dt
    FROM elements
),
per_request AS (
    SELECT request_id,
        count(*) FILTER (WHERE len(list_filter(types, lambda t: t IS NULL OR t = 'NULL')) > 0) AS missing_fields,
        count(*) FILTER (WHERE list_contains(types, 'VARCHAR')) AS quoted_numbers,
        count(*) FILTER (WHERE dt < window_start OR dt > window_end) AS outside_window,
        count(*) - count(DISTINCT coalesce(json_extract_string(e, '$.dt'), '<null>')) AS repeated
    FROM leaves
    GROUP BY request_id
)
SELECT o.request_id, o.location, CAST(json_array_length(o.body, '$.list') AS BIGINT) AS elements,
    coalesce(p.missing_fields, 0) AS missing_fields,
    coalesce(p.quoted_numbers, 0) AS quoted_numbers,
    coalesce(p.outside_window, 0) AS outside_window,
    coalesce(p.repeated, 0) AS repeated,
    CAST(len(list_filter(json_keys(o.body), lambda k: k NOT IN ('coord', 'list'))) AS BIGINT) AS unknown_top
FROM ok o LEFT JOIN per_request p ON o.request_id = p.request_id
