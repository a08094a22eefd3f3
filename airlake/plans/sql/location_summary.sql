-- with: staged
, names AS (SELECT DISTINCT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location FROM locations)
SELECT s.location, min(measurement_time) AS first_time, max(measurement_time) AS last_time, count(*) AS readings,
    count(DISTINCT "date") AS days,
    count(DISTINCT (coalesce(CAST(lon AS VARCHAR), '<null>'), coalesce(CAST(lat AS VARCHAR), '<null>'))) AS coord_texts,
    s.location IN (SELECT location FROM names) AS in_catalog
FROM staged s
GROUP BY s.location
