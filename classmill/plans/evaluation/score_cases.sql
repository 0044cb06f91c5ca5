-- Each usable score of a known employee once, with its label and its decision at 0.5.
SELECT DISTINCT run_id, employee_id, split_name, score, is_promoted AS label, (score > 0.5)::INT AS predicted,
       gender, department
FROM promotion_scores JOIN employees USING (employee_id) WHERE NOT isnan(score)
