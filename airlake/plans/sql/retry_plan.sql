-- with: audit
SELECT location, window_start, window_end, count(*) AS attempts,
    CAST(arg_max(http_status, (requested_at, request_id)) AS INTEGER) AS last_status
FROM audited
GROUP BY location, window_start, window_end
HAVING NOT bool_or(status IN ('ok', 'empty'))
