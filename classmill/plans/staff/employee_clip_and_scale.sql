PIVOT $clipped_staff_numbers
ON column_name IN ('no_of_trainings', 'age', 'previous_year_rating', 'length_of_service', 'avg_training_score')
USING max(wins) AS wins, max(wins_ss) AS wins_ss GROUP BY employee_id, split_name
