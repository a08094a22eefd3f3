-- with: staged
, numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY location ORDER BY measurement_time ASC NULLS LAST, measurementid ASC) AS k
    FROM staged
)
SELECT measurementid, location, lon, lat, measurement_time, aqi, aqi_category,
    co, "no", no2, o3, so2, pm2_5, pm10, nh3
FROM numbered
WHERE k <= 100
