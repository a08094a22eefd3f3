-- with: staged
SELECT measurementid, location, measurement_time,
    avg(pm2_5) OVER w AS pm2_5_24h, avg(no2) OVER w AS no2_24h, count(*) OVER w AS n_24h
FROM staged
WHERE measurement_time IS NOT NULL
WINDOW w AS (PARTITION BY location ORDER BY epoch RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
