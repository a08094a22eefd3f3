-- with: staged
-- with: longform
, monthly AS (
    SELECT CAST(date_trunc('month', "date") AS DATE) AS month, location, pollutant, avg(value) AS avg
    FROM longform
    GROUP BY 1, location, pollutant
)
