-- Compares every employee with every other, so it suits small tables only.
WITH complete AS (
    SELECT DISTINCT employee_id, no_of_trainings AS a, age AS b, previous_year_rating AS c, length_of_service AS d,
           avg_training_score AS e
    FROM $staff_rows WHERE previous_year_rating IS NOT NULL AND avg_training_score IS NOT NULL
), points AS (
    SELECT employee_id, COLUMNS('^[a-e]$') / coalesce(nullif(stddev_pop(COLUMNS('^[a-e]$')) OVER (), 0), 1) AS '\0'
    FROM complete
), distances AS (
    SELECT p.employee_id, q.employee_id AS neighbour_id,
           round((p.a - q.a) * (p.a - q.a) + (p.b - q.b) * (p.b - q.b) + (p.c - q.c) * (p.c - q.c)
                 + (p.d - q.d) * (p.d - q.d) + (p.e - q.e) * (p.e - q.e), 6) AS squared_distance
    FROM points p JOIN points q ON p.employee_id <> q.employee_id
), nearest AS (
    SELECT employee_id, min({'squared_distance': squared_distance, 'neighbour_id': neighbour_id}, 5) AS five
    FROM distances GROUP BY employee_id
)
SELECT employee_id, generate_subscripts(five, 1)::INT AS position, unnest(five).neighbour_id AS neighbour_id,
       unnest(five).squared_distance AS squared_distance
FROM nearest
