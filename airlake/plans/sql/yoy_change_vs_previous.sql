-- with: staged
-- with: yoy
SELECT c.location, c.latest_day,
    CASE WHEN p.co <> 0 THEN 100 * (c.co - p.co) / p.co END AS co_pct_change,
    CASE WHEN p."no" <> 0 THEN 100 * (c."no" - p."no") / p."no" END AS no_pct_change,
    CASE WHEN p.no2 <> 0 THEN 100 * (c.no2 - p.no2) / p.no2 END AS no2_pct_change,
    CASE WHEN p.o3 <> 0 THEN 100 * (c.o3 - p.o3) / p.o3 END AS o3_pct_change,
    CASE WHEN p.so2 <> 0 THEN 100 * (c.so2 - p.so2) / p.so2 END AS so2_pct_change,
    CASE WHEN p.pm2_5 <> 0 THEN 100 * (c.pm2_5 - p.pm2_5) / p.pm2_5 END AS pm2_5_pct_change,
    CASE WHEN p.pm10 <> 0 THEN 100 * (c.pm10 - p.pm10) / p.pm10 END AS pm10_pct_change,
    CASE WHEN p.nh3 <> 0 THEN 100 * (c.nh3 - p.nh3) / p.nh3 END AS nh3_pct_change
FROM cur c JOIN prev p ON c.location = p.location
