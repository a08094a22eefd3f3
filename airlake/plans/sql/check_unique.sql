-- with: staged
SELECT CAST(measurementid AS VARCHAR) AS value, count(*) AS n
FROM staged
WHERE measurementid IS NOT NULL
GROUP BY measurementid
HAVING count(*) > 1
