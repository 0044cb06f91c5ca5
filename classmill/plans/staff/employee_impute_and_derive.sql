SELECT employee_id, split_name, education, previous_year_rating, avg_training_score, training_x_rating,
       training_x_service, rating_x_service, training_per_service, training_per_age, training_sq, service_sq,
       rating_sq
FROM $filled_staff
