-- with: staged
-- with: longform
SELECT location, CAST((epoch % 86400) // 3600 AS INTEGER) AS hour, pollutant, avg(value) AS avg, count(*) AS n
FROM longform
GROUP BY location, 2, pollutant
