-- with: staged
, counts AS (
    SELECT location, CAST(date_trunc('month', "date") AS DATE) AS month, aqi_category, count(*) AS readings
    FROM staged
    WHERE measurement_time IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT location, month, aqi_category, readings,
    readings / sum(readings) OVER (PARTITION BY location, month) AS share
FROM counts
