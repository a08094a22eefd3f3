, timed AS (SELECT * FROM staged WHERE measurement_time IS NOT NULL),
anchors AS (
    SELECT location, CAST(max("date") - 1 AS DATE) AS latest_day,
        CAST(max("date") - 1 - INTERVAL 1 YEAR AS DATE) AS prior_day
    FROM timed
    GROUP BY location
),
cur AS (
    SELECT t.location, a.latest_day,
        avg(co) AS co, avg("no") AS "no", avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2,
        avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(nh3) AS nh3
    FROM timed t JOIN anchors a ON t.location = a.location AND t."date" = a.latest_day
    GROUP BY t.location, a.latest_day
),
prev AS (
    SELECT t.location,
        avg(co) AS co, avg("no") AS "no", avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2,
        avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(nh3) AS nh3
    FROM timed t JOIN anchors a ON t.location = a.location AND t."date" = a.prior_day
    GROUP BY t.location
)
