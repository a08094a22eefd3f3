-- with: staged
, kept_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location, lon, lat, "time"
-- with: preference
            ) AS rn
    FROM raw_keyed
    WHERE NOT (loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')
),
kept AS (SELECT *, md5(concat_ws('-', location, lon, lat, "time")) AS id FROM kept_ranked WHERE rn = 1)
SELECT s.measurementid, s.location, s.measurement_time, CASE WHEN k.id IS NULL THEN 'removed' ELSE 'restored' END AS change,
    k.aqi_int AS aqi, k.co, k."no", k.no2, k.o3, k.so2, k.pm2_5, k.pm10, k.nh3
FROM staged s LEFT JOIN kept k ON k.id = s.measurementid
WHERE k.id IS NULL
    OR ROW(s.aqi, s.co, s."no", s.no2, s.o3, s.so2, s.pm2_5, s.pm10, s.nh3)
        IS DISTINCT FROM ROW(k.aqi_int, k.co, k."no", k.no2, k.o3, k.so2, k.pm2_5, k.pm10, k.nh3)
