-- with: staged
, computed AS (
    SELECT 'measurementid' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE measurementid IS NULL) AS failures
    UNION ALL
    SELECT 'location' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE location IS NULL) AS failures
    UNION ALL
    SELECT 'measurement_time' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE measurement_time IS NULL) AS failures
    UNION ALL
    SELECT 'aqi' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE aqi IS NULL) AS failures
    UNION ALL
    SELECT 'co' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE co IS NULL) AS failures
    UNION ALL
    SELECT 'no' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE "no" IS NULL) AS failures
    UNION ALL
    SELECT 'no2' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE no2 IS NULL) AS failures
    UNION ALL
    SELECT 'o3' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE o3 IS NULL) AS failures
    UNION ALL
    SELECT 'so2' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE so2 IS NULL) AS failures
    UNION ALL
    SELECT 'pm2_5' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE pm2_5 IS NULL) AS failures
    UNION ALL
    SELECT 'pm10' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE pm10 IS NULL) AS failures
    UNION ALL
    SELECT 'nh3' AS column_name, 'not_null' AS test, (SELECT count(*) FROM staged WHERE nh3 IS NULL) AS failures
    UNION ALL
    SELECT 'co', 'not_zero', (SELECT count(*) FROM staged WHERE co = 0)
    UNION ALL
    SELECT 'no', 'not_zero', (SELECT count(*) FROM staged WHERE "no" = 0)
    UNION ALL
    SELECT 'no2', 'not_zero', (SELECT count(*) FROM staged WHERE no2 = 0)
    UNION ALL
    SELECT 'o3', 'not_zero', (SELECT count(*) FROM staged WHERE o3 = 0)
    UNION ALL
    SELECT 'so2', 'not_zero', (SELECT count(*) FROM staged WHERE so2 = 0)
    UNION ALL
    SELECT 'pm2_5', 'not_zero', (SELECT count(*) FROM staged WHERE pm2_5 = 0)
    UNION ALL
    SELECT 'pm10', 'not_zero', (SELECT count(*) FROM staged WHERE pm10 = 0)
    UNION ALL
    SELECT 'nh3', 'not_zero', (SELECT count(*) FROM staged WHERE nh3 = 0)
    UNION ALL
    SELECT 'measurementid', 'unique', (SELECT count(*) FROM (SELECT measurementid FROM staged WHERE measurementid IS NOT NULL GROUP BY measurementid HAVING count(*) > 1))
    UNION ALL
    SELECT 'location', 'unique', (SELECT count(*) FROM (SELECT location FROM staged WHERE location IS NOT NULL GROUP BY location HAVING count(*) > 1))
    UNION ALL
    SELECT 'aqi', 'unique', (SELECT count(*) FROM (SELECT aqi FROM staged WHERE aqi IS NOT NULL GROUP BY aqi HAVING count(*) > 1))
)
SELECT r.rule_id, r.target, r.column_name, r.test, r.severity,
    CAST(coalesce(
        c.failures,
        CASE WHEN r.test = 'accepted_values' THEN (
            SELECT count(DISTINCT aqi) FROM staged
            WHERE r.column_name = 'aqi' AND aqi IS NOT NULL AND NOT list_contains(r.accepted_values, aqi))
        END, 0) AS BIGINT) AS failures,
    CASE WHEN coalesce(c.failures, CASE WHEN r.test = 'accepted_values' THEN (
            SELECT count(DISTINCT aqi) FROM staged
            WHERE r.column_name = 'aqi' AND aqi IS NOT NULL AND NOT list_contains(r.accepted_values, aqi))
        END, 0) = 0 THEN 'pass' ELSE r.severity END AS status
FROM check_rules r
LEFT JOIN computed c ON c.column_name = r.column_name AND c.test = r.test
