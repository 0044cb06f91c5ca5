SELECT employee_id, split_name, label, previous_year_rating_ss, avg_training_score_ss,
       previous_year_rating_wins_ss, awards_won_te
FROM $promotion_features_six JOIN $employee_target_encoding USING (employee_id, split_name)
