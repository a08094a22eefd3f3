, longform AS (
    SELECT measurementid, location, measurement_time, epoch, "date", pollutant, value
    FROM (SELECT measurementid, location, measurement_time, epoch, "date",
              co, "no", no2, o3, so2, pm2_5, pm10, nh3 FROM staged WHERE measurement_time IS NOT NULL)
    UNPIVOT (value FOR pollutant IN (co, "no", no2, o3, so2, pm2_5, pm10, nh3))
    WHERE value IS NOT NULL
)
