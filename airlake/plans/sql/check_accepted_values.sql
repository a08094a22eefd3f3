-- with: staged
SELECT aqi AS value, count(*) AS n
FROM staged
WHERE aqi IS NOT NULL AND aqi NOT IN (1, 2, 3, 4, 5)
GROUP BY aqi
