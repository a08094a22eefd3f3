-- with: staged
-- with: longform
SELECT CAST(date_trunc('month', "date") AS DATE) AS month, location, pollutant, avg(value) AS avg, count(*) AS n
FROM longform
GROUP BY 1, location, pollutant
