SELECT column_name,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew_before,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(wins) = max(wins) THEN 0 ELSE skewness(wins) END AS skew_after,
       count(*) FILTER (abs(wins - x) > 1e-9) AS clipped_count
FROM $clipped_staff_numbers WHERE split_name = 'train' GROUP BY column_name
