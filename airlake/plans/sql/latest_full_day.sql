-- with: staged
-- with: yoy
SELECT a.location, a.latest_day, a.prior_day,
    (SELECT count(*) FROM timed t WHERE t.location = a.location AND t."date" = a.latest_day) AS rows_latest,
    (SELECT count(*) FROM timed t WHERE t.location = a.location AND t."date" = a.prior_day) AS rows_prior
FROM anchors a
