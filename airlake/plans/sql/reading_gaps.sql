-- with: staged
-- with: gaps
SELECT location, to_timestamp(gap_start) AS gap_start, to_timestamp(gap_end) AS gap_end, missing_hours FROM gaps_epoch
