-- with: staged
SELECT measurementid, location FROM staged WHERE "no" = 0
