-- The lines join the train employees as a further split, from which nothing is fitted.
WITH train AS (SELECT * FROM $split_staff WHERE split_name = 'train'), filled AS MATERIALIZED (
    SELECT row_number() OVER () AS line, path, employee_id, split_name, awards_won,
           coalesce(previous_year_rating, (SELECT quantile_cont(previous_year_rating, 0.5) FROM train)) AS rating,
           coalesce(avg_training_score, (SELECT avg(avg_training_score) FROM train)) AS score
    FROM (FROM train UNION ALL BY NAME SELECT *, 'new' AS split_name FROM $employee_csv_ingest)
), numbers AS (
    SELECT *, unnest(['rating', 'score', 'product', 'square']) AS column_name,
           unnest([rating, score, score * rating, score * score]) AS x
    FROM filled
), features AS (
    SELECT path, employee_id, awards_won,
           max(ss) FILTER (column_name = 'rating') AS previous_year_rating_ss,
           max(ss) FILTER (column_name = 'score') AS avg_training_score_ss,
           max(ss) FILTER (column_name = 'product') AS training_x_rating_ss,
           max(ss) FILTER (column_name = 'square') AS training_sq_ss,
           max(wins_ss) FILTER (column_name = 'rating') AS previous_year_rating_wins_ss
    FROM $clipped_and_scaled WHERE split_name = 'new' GROUP BY line, path, employee_id, awards_won
)
SELECT features.*, coalesce(rate, (SELECT avg(is_promoted) FROM train)) AS awards_won_te
FROM features LEFT JOIN (SELECT awards_won, avg(is_promoted) AS rate FROM train GROUP BY awards_won) USING (awards_won)
