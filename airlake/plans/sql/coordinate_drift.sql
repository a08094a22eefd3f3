-- with: staged
, catalog AS (
    SELECT regexp_replace(location, '^\s+|\s+$', '', 'g') AS location,
        CASE WHEN count(*) = 1 THEN min(latitude) END AS cat_lat,
        CASE WHEN count(*) = 1 THEN min(longitude) END AS cat_lon
    FROM locations GROUP BY 1
),
variants AS (
    SELECT location, lon, lat, count(*) AS readings FROM staged
    WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY location, lon, lat
)
SELECT v.location, v.lon, v.lat, v.readings, c.cat_lat, c.cat_lon,
    CASE WHEN c.cat_lat IS NOT NULL AND c.cat_lon IS NOT NULL
        THEN greatest(abs(v.lat - c.cat_lat), abs(v.lon - c.cat_lon)) END AS max_offset
FROM variants v LEFT JOIN catalog c ON v.location = c.location
