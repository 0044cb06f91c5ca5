WITH numbers AS (
    SELECT column_name, x AS v, unnest(['all', if(is_promoted = 1, 'promoted', 'other')]) AS population
    FROM $staff_numbers WHERE x IS NOT NULL
), spans AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi FROM numbers GROUP BY column_name
), bandwidths AS (
    SELECT column_name, population, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM numbers GROUP BY column_name, population HAVING min(v) < max(v)
), points AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM bandwidths JOIN spans USING (column_name))
), curves AS (
    SELECT column_name, population, point, x,
           sum((hi - lo) / 20 * exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN numbers USING (column_name, population) GROUP BY column_name, population, point, x
)
SELECT * REPLACE (if(height < 1e-9, 0, height) AS height) FROM curves
