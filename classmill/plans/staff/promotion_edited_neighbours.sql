-- Compares every train employee with every other, so it suits small tables only.
WITH points (employee_id, split_name, label, a, b, c, d, e, f) AS (
    SELECT * FROM $promotion_features_six WHERE split_name = 'train'
), nearest AS (
    SELECT p.employee_id, p.label,
           min_by((p.label = q.label)::INT,
                  (round((p.a - q.a) * (p.a - q.a) + (p.b - q.b) * (p.b - q.b) + (p.c - q.c) * (p.c - q.c)
                         + (p.d - q.d) * (p.d - q.d) + (p.e - q.e) * (p.e - q.e) + (p.f - q.f) * (p.f - q.f), 6),
                   q.employee_id), 3) AS three
    FROM points p LEFT JOIN points q ON p.employee_id <> q.employee_id GROUP BY p.employee_id, p.label
)
SELECT employee_id, label, coalesce(list_sum(three), 0)::INT AS agreeing, coalesce(list_min(three), 1) = 1 AS kept
FROM nearest
