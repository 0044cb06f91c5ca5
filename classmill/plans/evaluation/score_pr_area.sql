WITH strips AS (
    SELECT run_id, (recall - lag(recall) OVER along) * (precision + lag(precision) OVER along) / 2 AS strip
    FROM $score_pr_curve WINDOW along AS (PARTITION BY run_id ORDER BY point)
)
SELECT * FROM (SELECT run_id, count(*) AS cases, sum(label)::BIGINT AS positives
               FROM $score_cases WHERE split_name = 'test' GROUP BY run_id)
LEFT JOIN (SELECT run_id, sum(strip) AS pr_area FROM strips GROUP BY run_id) USING (run_id)
