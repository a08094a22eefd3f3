                ORDER BY ingest_end DESC NULLS LAST, aqi_int ASC NULLS LAST,
                    co ASC NULLS LAST, "no" ASC NULLS LAST, no2 ASC NULLS LAST, o3 ASC NULLS LAST,
                    so2 ASC NULLS LAST, pm2_5 ASC NULLS LAST, pm10 ASC NULLS LAST, nh3 ASC NULLS LAST
