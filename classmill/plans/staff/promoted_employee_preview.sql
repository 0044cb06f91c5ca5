SELECT DISTINCT employee_id, no_of_trainings, age, previous_year_rating, length_of_service, avg_training_score
FROM $staff_rows
WHERE is_promoted = 1 AND gender = 'f' AND previous_year_rating IS NOT NULL AND avg_training_score IS NOT NULL
ORDER BY employee_id LIMIT 10
