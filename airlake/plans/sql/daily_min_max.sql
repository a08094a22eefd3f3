-- with: staged
, longform AS (
    SELECT "date", location, pollutant, value
    FROM (SELECT "date", location, co, "no", no2, o3, so2, pm2_5, pm10, nh3 FROM staged WHERE measurement_time IS NOT NULL)
    UNPIVOT (value FOR pollutant IN (co, "no", no2, o3, so2, pm2_5, pm10, nh3))
)
SELECT "date", location, pollutant, min(value) AS min_value, max(value) AS max_value, count(value) AS n
FROM longform
WHERE value IS NOT NULL
GROUP BY "date", location, pollutant
