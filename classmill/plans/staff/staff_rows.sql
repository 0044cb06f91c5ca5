-- All staff rows, repeats included, with NaN as null.
SELECT * REPLACE (
    if(isnan(previous_year_rating), NULL, previous_year_rating) AS previous_year_rating,
    if(isnan(avg_training_score), NULL, avg_training_score) AS avg_training_score)
FROM employees
