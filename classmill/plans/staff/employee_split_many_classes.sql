WITH staff AS (SELECT DISTINCT employee_id, department, region FROM employees), sizes AS (
    SELECT department, region, count(*) AS size, sum(size) OVER () AS n FROM staff GROUP BY department, region
), first_shares AS (
    SELECT *, (n + 4) // 5 AS test, test * size // n AS whole, test * size % n AS rest FROM sizes
), tested AS (
    SELECT department, region, size, n - test AS m,
           whole + (row_number() OVER (ORDER BY rest DESC, department, region) <= test - sum(whole) OVER ())::INT AS tests
    FROM first_shares
), second_shares AS (
    SELECT *, (m + 9) // 10 AS val, val * (size - tests) // greatest(m, 1) AS whole,
           val * (size - tests) % greatest(m, 1) AS rest
    FROM tested
), quotas AS (
    SELECT department, region, tests,
           whole + (row_number() OVER (ORDER BY rest DESC, department, region) <= val - sum(whole) OVER ())::INT AS vals
    FROM second_shares
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY department, region ORDER BY md5('42:split:' || employee_id), employee_id)
        AS place
    FROM staff
)
SELECT employee_id, department, region,
       CASE WHEN place <= tests THEN 'test' WHEN place <= tests + vals THEN 'val' ELSE 'train' END AS split_name
FROM ranked JOIN quotas USING (department, region)
