WITH staff AS $staff_rows, sizes AS (
    SELECT 'all_columns' AS scope, size FROM (SELECT *, count(*) AS size FROM staff GROUP BY ALL)
    UNION ALL
    SELECT 'without_id', size FROM (SELECT * EXCLUDE (employee_id), count(*) AS size FROM staff GROUP BY ALL)
)
SELECT scope, sum(size)::BIGINT AS row_count, sum(size - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (size > 1) AS repeated_groups
FROM sizes GROUP BY scope
