-- Each employee once, with the stratified 72/8/20 split. With two labels, sharing by largest remainder
-- is the same as rounding the share of label 0 half up.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY is_promoted ORDER BY md5('42:split:' || employee_id), employee_id) AS place,
           count(*) OVER () AS n, count(*) FILTER (is_promoted = 0) OVER () AS zeros
    FROM (SELECT DISTINCT * FROM $staff_rows)
), sized AS (
    SELECT *, (n + 4) // 5 AS test, (2 * test * zeros + n) // (2 * n) AS test_zeros, (n - test + 9) // 10 AS val,
           (2 * val * (zeros - test_zeros) + n - test) // greatest(2 * (n - test), 1) AS val_zeros
    FROM ranked
)
SELECT * EXCLUDE (place, n, zeros, test, test_zeros, val, val_zeros),
       CASE WHEN place <= if(is_promoted = 0, test_zeros, test - test_zeros) THEN 'test'
            WHEN place <= if(is_promoted = 0, test_zeros + val_zeros, test + val - test_zeros - val_zeros) THEN 'val'
            ELSE 'train' END AS split_name
FROM sized
