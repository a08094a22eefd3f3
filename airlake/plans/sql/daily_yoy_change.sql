-- with: staged
, daily AS (
    SELECT "date", location,
        avg(co) AS co, avg("no") AS "no", avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2,
        avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(nh3) AS nh3
    FROM staged
    WHERE "date" IS NOT NULL
    GROUP BY "date", location
)
SELECT c.location, c."date",
    CASE WHEN c.co <> 0 THEN 100 * (c.co - p.co) / c.co END AS co_pct_change,
    CASE WHEN c."no" <> 0 THEN 100 * (c."no" - p."no") / c."no" END AS no_pct_change,
    CASE WHEN c.no2 <> 0 THEN 100 * (c.no2 - p.no2) / c.no2 END AS no2_pct_change,
    CASE WHEN c.o3 <> 0 THEN 100 * (c.o3 - p.o3) / c.o3 END AS o3_pct_change,
    CASE WHEN c.so2 <> 0 THEN 100 * (c.so2 - p.so2) / c.so2 END AS so2_pct_change,
    CASE WHEN c.pm2_5 <> 0 THEN 100 * (c.pm2_5 - p.pm2_5) / c.pm2_5 END AS pm2_5_pct_change,
    CASE WHEN c.pm10 <> 0 THEN 100 * (c.pm10 - p.pm10) / c.pm10 END AS pm10_pct_change,
    CASE WHEN c.nh3 <> 0 THEN 100 * (c.nh3 - p.nh3) / c.nh3 END AS nh3_pct_change
FROM daily c JOIN daily p
    ON c.location = p.location AND p."date" = CAST(c."date" - INTERVAL 1 YEAR AS DATE)
