, hours AS (
    SELECT DISTINCT location, epoch - (epoch % 3600) AS hour FROM staged WHERE measurement_time IS NOT NULL
),
gaps_epoch AS (
    SELECT location, prev + 3600 AS gap_start, hour - 3600 AS gap_end, (hour - prev) // 3600 - 1 AS missing_hours
    FROM (SELECT location, hour, lag(hour) OVER (PARTITION BY location ORDER BY hour) AS prev FROM hours)
    WHERE hour - prev > 3600
)
