WITH cells AS MATERIALIZED (
    SELECT row_id,
           unnest(['is_promoted', 'no_of_trainings', 'age', 'previous_year_rating', 'length_of_service',
                   'avg_training_score']) AS name,
           unnest([is_promoted, no_of_trainings, age, previous_year_rating, length_of_service,
                   avg_training_score]) AS x
    FROM (SELECT *, row_number() OVER () AS row_id FROM $staff_rows)
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (row_id) GROUP BY a.name, b.name
