WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM $staff_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), gaps AS (
    SELECT column_name, count(*) AS row_count, count(cell) AS filled_count,
           100 * (count(*) - count(cell)) / count(*) AS missing_percent, count(DISTINCT cell) <= 1 AS is_constant
    FROM cells GROUP BY column_name
), summaries AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
           CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew
    FROM $staff_numbers GROUP BY column_name
)
SELECT gaps.column_name,
       CASE WHEN gaps.column_name = 'employee_id' THEN 'id' WHEN gaps.column_name = 'is_promoted' THEN 'label'
            WHEN summaries.column_name IS NULL THEN 'category' ELSE 'numeric' END AS kind,
       gaps.* EXCLUDE (column_name), summaries.* EXCLUDE (column_name)
FROM gaps LEFT JOIN summaries ON gaps.column_name = summaries.column_name
