SELECT source_file, min(loaded_at) AS loaded_at, lon, lat, aqi, co, "no", no2, o3, so2, pm2_5, pm10, nh3, "time"
FROM raw_readings
GROUP BY ALL
