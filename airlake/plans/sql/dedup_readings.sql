-- with: staged
SELECT location, lon, lat, "time", ingest_end, aqi, co, "no", no2, o3, so2, pm2_5, pm10, nh3
FROM raw_ranked
WHERE rn = 1
