-- with: staged
SELECT measurementid, location, measurement_time, pollutant, value
FROM (SELECT measurementid, location, measurement_time, co, "no", no2, o3, so2, pm2_5, pm10, nh3 FROM staged)
UNPIVOT (value FOR pollutant IN (co, "no", no2, o3, so2, pm2_5, pm10, nh3))
WHERE value IS NOT NULL
