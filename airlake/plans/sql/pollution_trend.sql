-- with: monthly
SELECT b.location, b.pollutant, median((b.avg - a.avg) / (year(b.month) - year(a.month))) AS slope_per_year,
    count(*) AS pairs, min(a.month) AS first_month, max(b.month) AS last_month
FROM monthly a JOIN monthly b
    ON a.location = b.location AND a.pollutant = b.pollutant AND month(a.month) = month(b.month) AND a.month < b.month
GROUP BY b.location, b.pollutant
