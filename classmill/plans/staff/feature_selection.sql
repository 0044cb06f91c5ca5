SELECT feature, abs(strength) AS strength, coalesce(abs(strength) >= 0.1, false) AS kept
FROM $promotion_association_report
WHERE measure = 'cramers_v'
   OR feature IN ('no_of_trainings', 'age', 'previous_year_rating', 'length_of_service', 'avg_training_score')
