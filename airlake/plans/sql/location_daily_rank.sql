-- with: staged
, daily AS (
    SELECT "date", location, avg(pm2_5) AS daily_pm2_5_avg
    FROM staged
    WHERE "date" IS NOT NULL
    GROUP BY "date", location
)
SELECT "date", location, daily_pm2_5_avg,
    CAST(rank() OVER (PARTITION BY "date" ORDER BY daily_pm2_5_avg DESC) AS INTEGER) AS rank,
    count(*) OVER (PARTITION BY "date") AS locations
FROM daily
WHERE daily_pm2_5_avg IS NOT NULL
