-- with: staged
, limits AS (
    SELECT * FROM (VALUES ('pm2_5', 25.0), ('pm10', 50.0), ('no2', 200.0), ('o3', 120.0)) AS t(pollutant, limit_value)
),
series AS (
    SELECT location, pollutant, measurement_time, epoch, measurementid, value
    FROM (SELECT location, measurement_time, epoch, measurementid, pm2_5, pm10, no2, o3 FROM staged WHERE measurement_time IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR pollutant IN (pm2_5, pm10, no2, o3))
),
flagged AS (
    SELECT s.*, coalesce(s.value > l.limit_value, false) AS exceed
    FROM series s JOIN limits l ON s.pollutant = l.pollutant
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY location, pollutant ORDER BY epoch, measurementid)
        - row_number() OVER (PARTITION BY location, pollutant, exceed ORDER BY epoch, measurementid) AS island
    FROM flagged
)
SELECT location, pollutant, min(measurement_time) AS start_time, max(measurement_time) AS end_time,
    max(value) AS peak, count(*) AS readings
FROM islands
WHERE exceed
GROUP BY location, pollutant, island
