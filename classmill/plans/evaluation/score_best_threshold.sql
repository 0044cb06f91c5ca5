WITH best AS (
    SELECT run_id, first(percent / 100 ORDER BY f1 DESC, percent) AS best, max(f1) AS f1
    FROM $score_threshold_sweep WHERE f1 > 0 GROUP BY run_id
), decided AS (
    SELECT run_id, coalesce(best, 0.5) AS threshold, coalesce(f1, 0) AS val_f1, label,
           if(split_name = 'test', (score > threshold)::INT, NULL) AS chosen
    FROM $score_cases LEFT JOIN best USING (run_id)
)
SELECT run_id, threshold, val_f1, count(*) FILTER (label + chosen = 2) AS tp, count(*) FILTER (label < chosen) AS fp,
       count(*) FILTER (label > chosen) AS fn, count(*) FILTER (label + chosen = 0) AS tn,
       avg((label = chosen)::INT) AS test_accuracy,
       2 * sum(label * chosen) / greatest(sum(label + chosen), 1) AS test_f1
FROM decided GROUP BY run_id, threshold, val_f1
