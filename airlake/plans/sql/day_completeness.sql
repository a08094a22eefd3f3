-- with: staged
SELECT location, "date", CAST(count(DISTINCT (epoch % 86400) // 3600) AS INTEGER) AS hours, count(*) AS readings,
    count(DISTINCT (epoch % 86400) // 3600) = 24 AS complete
FROM staged
WHERE measurement_time IS NOT NULL
GROUP BY location, "date"
