-- with: old_fact
SELECT location, mark FROM marks
