-- with: staged
SELECT measurementid, location FROM staged WHERE measurement_time IS NULL
