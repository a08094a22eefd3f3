-- with: staged
-- with: longform
, limits AS (
    SELECT * FROM (VALUES ('pm2_5', 25.0), ('pm10', 50.0), ('no2', 200.0), ('o3', 120.0)) AS t(pollutant, limit_value)
)
SELECT l.location, CAST(date_trunc('month', l."date") AS DATE) AS month, l.pollutant,
    count(*) FILTER (WHERE l.value > m.limit_value) AS exceed, count(*) AS n
FROM longform l JOIN limits m ON l.pollutant = m.pollutant
GROUP BY 1, 2, 3
