-- with: old_fact
, new_staged AS (
    SELECT md5(concat_ws('-', location, lon, lat, "time")) AS measurementid, location,
        TRY_CAST(lon AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat, to_timestamp(epoch) AS measurement_time,
        aqi_int AS aqi,
        CASE aqi_int WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
            WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' ELSE 'EMPTY' END AS aqi_category,
        co, "no", no2, o3, so2, pm2_5, pm10, nh3
    FROM ranked WHERE rn = 1 AND NOT coalesce(is_old, false)
)
SELECT * FROM new_staged WHERE measurement_time >= (SELECT mark FROM marks WHERE location IS NULL)
