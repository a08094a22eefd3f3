-- with: monthly
, sites AS (
    SELECT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location, radians(min(latitude)) AS lat, radians(min(longitude)) AS lon
    FROM locations GROUP BY 1
    HAVING count(*) = 1 AND min(latitude) IS NOT NULL AND min(longitude) IS NOT NULL
),
placed AS (SELECT * FROM sites WHERE location IN (SELECT location FROM monthly)),
ranked AS (
    SELECT a.location, b.location AS neighbour, row_number() OVER (
        PARTITION BY a.location
        ORDER BY pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2), b.location
    ) AS n
    FROM placed a JOIN placed b ON a.location <> b.location
)
SELECT m.month, m.location, m.pollutant, any_value(m.avg) AS avg, count(o.avg) AS neighbours, avg(o.avg) AS neighbour_avg,
    any_value(m.avg) / NULLIF(avg(o.avg), 0) AS ratio
FROM monthly m JOIN placed p ON p.location = m.location
LEFT JOIN ranked r ON r.location = m.location AND r.n <= 5
LEFT JOIN monthly o ON o.location = r.neighbour AND o.month = m.month AND o.pollutant = m.pollutant
GROUP BY m.month, m.location, m.pollutant
