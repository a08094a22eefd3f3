WITH audited AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL OR http_status <> 200 THEN 'error'
            WHEN NOT coalesce(json_valid(body), false) THEN 'no_data'
            WHEN json_type(body, '$.list') IS NULL OR json_type(body, '$.list') <> 'ARRAY' THEN 'no_data'
            WHEN json_array_length(body, '$.list') = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM api_responses
)
