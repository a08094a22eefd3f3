WITH named AS (
    SELECT *, regexp_replace(location, '^\s+|\s+$', '', 'g') AS trimmed_name FROM locations
),
flagged AS (
    SELECT location, latitude, longitude,
        concat_ws(',',
            CASE WHEN location <> trimmed_name THEN 'untrimmed' END,
            CASE WHEN count(*) OVER (PARTITION BY trimmed_name) > 1 THEN 'duplicate' END,
            CASE WHEN contains(location, '_') OR contains(location, '-') THEN 'separator' END,
            CASE WHEN regexp_matches(location, '[^\x00-\x7F]') THEN 'non_ascii' END,
            CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coord' END,
            CASE WHEN NOT coalesce(latitude BETWEEN -90 AND 90, true) OR NOT coalesce(longitude BETWEEN -180 AND 180, true)
                THEN 'out_of_range' END
        ) AS issues
    FROM named
)
SELECT location, latitude, longitude, issues FROM flagged WHERE issues <> ''
