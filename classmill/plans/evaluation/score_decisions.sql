WITH decided AS (
    SELECT DISTINCT run_id, employee_id, split_name, if(isnan(score), NULL, score) AS score, is_promoted AS label,
           if(isnan(score), NULL, score > 0.5)::INT AS predicted
    FROM promotion_scores LEFT JOIN employees USING (employee_id)
)
SELECT *, CASE label = predicted WHEN true THEN 't' WHEN false THEN 'f' END || if(predicted = 1, 'p', 'n') AS outcome
FROM decided
