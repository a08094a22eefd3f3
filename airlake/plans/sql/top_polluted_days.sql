-- with: staged
, daily AS (
    SELECT "date", location, avg(pm2_5) AS daily_pm2_5_avg
    FROM staged
    WHERE "date" IS NOT NULL
    GROUP BY "date", location
),
ranked AS (
    SELECT CAST(date_trunc('month', "date") AS DATE) AS month, location, "date", daily_pm2_5_avg,
        CAST(row_number() OVER (PARTITION BY date_trunc('month', "date")
            ORDER BY daily_pm2_5_avg DESC, location ASC, "date" ASC) AS INTEGER) AS rank
    FROM daily
    WHERE daily_pm2_5_avg IS NOT NULL
)
SELECT month, rank, location, "date", daily_pm2_5_avg
FROM ranked
WHERE rank <= 10
