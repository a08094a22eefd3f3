-- with: staged
, worst AS (
    SELECT "date", location, max(CASE WHEN aqi BETWEEN 1 AND 5 THEN aqi END) AS worst_aqi, count(*) AS readings
    FROM staged
    WHERE measurement_time IS NOT NULL
    GROUP BY "date", location
)
SELECT "date", location, worst_aqi,
    CASE worst_aqi WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
        WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' ELSE 'EMPTY' END AS worst_category,
    readings
FROM worst
