WITH numbers AS (
    SELECT employee_id, split_name, is_promoted AS label, awards_won,
           unnest(['rating', 'score', 'product', 'square']) AS column_name,
           unnest([previous_year_rating, avg_training_score, training_x_rating, training_sq]) AS x
    FROM $filled_staff
)
SELECT employee_id, split_name, label, awards_won,
       max(ss) FILTER (column_name = 'rating') AS previous_year_rating_ss,
       max(ss) FILTER (column_name = 'score') AS avg_training_score_ss,
       max(ss) FILTER (column_name = 'product') AS training_x_rating_ss,
       max(ss) FILTER (column_name = 'square') AS training_sq_ss,
       max(wins_ss) FILTER (column_name = 'rating') AS previous_year_rating_wins_ss
FROM $clipped_and_scaled GROUP BY ALL
