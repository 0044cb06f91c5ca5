WITH categories AS MATERIALIZED $staff_categories, pairs AS (
    SELECT l.column_name AS column_a, r.column_name AS column_b, l.category AS a, r.category AS b
    FROM categories l JOIN categories r USING (row_id) WHERE l.column_name < r.column_name
)
SELECT * FROM $chi_square_of_pairs
