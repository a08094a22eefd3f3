-- with: staged
, newest AS (SELECT location, max(measurement_time) AS newest, max(epoch) AS e FROM staged GROUP BY location)
SELECT location, newest, (1743465600 - e) / 3600.0 AS age_hours,
    CASE WHEN e IS NULL OR (1743465600 - e) / 3600.0 > 24 THEN 'error'
         WHEN (1743465600 - e) / 3600.0 > 12 THEN 'warn' ELSE 'pass' END AS status
FROM newest
