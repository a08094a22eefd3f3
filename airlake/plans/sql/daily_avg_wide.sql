-- with: staged
SELECT "date", location,
    avg(co) AS daily_co_avg, avg("no") AS daily_no_avg, avg(no2) AS daily_no2_avg,
    avg(o3) AS daily_o3_avg, avg(so2) AS daily_so2_avg, avg(pm2_5) AS daily_pm2_5_avg,
    avg(pm10) AS daily_pm10_avg, avg(nh3) AS daily_nh3_avg
FROM staged
GROUP BY "date", location
