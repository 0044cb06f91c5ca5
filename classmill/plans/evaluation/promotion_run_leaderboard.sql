SELECT run_id, row_number() OVER (ORDER BY round(val_f1, 9) DESC, run_id) AS position, threshold, val_f1, test_f1,
       pr_area, best_epoch
FROM $score_best_threshold
LEFT JOIN $score_pr_area USING (run_id)
LEFT JOIN (SELECT * FROM $training_early_stopping WHERE phase = 'fit') USING (run_id)
