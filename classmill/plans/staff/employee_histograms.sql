WITH numbers AS (SELECT * FROM $staff_numbers WHERE x IS NOT NULL),
spans AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM numbers GROUP BY column_name),
bins AS (SELECT *, unnest(range(if(hi > lo, 20, 1)))::INT AS bin FROM spans),
binned AS (
    SELECT column_name, is_promoted, if(hi > lo, least(floor(20 * (x - lo) / (hi - lo)), 19), 0)::INT AS bin
    FROM numbers JOIN spans USING (column_name)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 20 AS lower_edge, lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
       count(is_promoted) AS row_count, count(*) FILTER (is_promoted = 1) AS promoted_count,
       count(*) FILTER (is_promoted = 0) AS other_count
FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY column_name, bin, lo, hi
