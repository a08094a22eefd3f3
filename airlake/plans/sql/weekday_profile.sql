-- with: staged
-- with: longform
SELECT location, CAST(isodow("date") AS INTEGER) AS weekday, pollutant, avg(value) AS avg, count(*) AS n
FROM longform
GROUP BY location, 2, pollutant
