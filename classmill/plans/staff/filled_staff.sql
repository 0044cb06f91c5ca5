-- Each employee with gaps filled from the train rows, and with the derived columns.
WITH staff AS $split_staff, train AS (SELECT * FROM staff WHERE split_name = 'train'), filled AS (
    SELECT * REPLACE (
        coalesce(previous_year_rating, (SELECT quantile_cont(previous_year_rating, 0.5) FROM train))
            AS previous_year_rating,
        coalesce(avg_training_score, (SELECT avg(avg_training_score) FROM train)) AS avg_training_score,
        coalesce(education, (SELECT education FROM train WHERE education IS NOT NULL
                             GROUP BY education ORDER BY count(*) DESC, education LIMIT 1)) AS education)
    FROM staff
)
SELECT *, avg_training_score * previous_year_rating AS training_x_rating,
       avg_training_score * length_of_service AS training_x_service,
       previous_year_rating * length_of_service AS rating_x_service,
       avg_training_score / nullif(length_of_service::DOUBLE + 1, 0) AS training_per_service,
       avg_training_score / nullif(age::DOUBLE + 1, 0) AS training_per_age,
       pow(avg_training_score, 2) AS training_sq, pow(length_of_service, 2) AS service_sq,
       pow(previous_year_rating, 2) AS rating_sq
FROM filled
