-- Every x of `numbers` (split_name, column_name, x, ...) clipped as `wins`, and both standardised.
WITH bounds AS (
    SELECT column_name, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi
    FROM numbers WHERE split_name = 'train' GROUP BY column_name
), clipped AS (
    SELECT numbers.*, CASE WHEN x < lo THEN lo WHEN x > hi THEN hi WHEN lo IS NOT NULL THEN x END AS wins
    FROM numbers LEFT JOIN bounds USING (column_name)
), moments AS (
    SELECT column_name, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS deviation,
           avg(wins) AS wins_mean, if(min(wins) < max(wins), stddev_pop(wins), 1) AS wins_deviation
    FROM clipped WHERE split_name = 'train' GROUP BY column_name
), scaled AS (
    SELECT clipped.*, (x - mean) / deviation AS ss, (wins - wins_mean) / wins_deviation AS wins_ss
    FROM clipped LEFT JOIN moments USING (column_name)
)
SELECT * REPLACE (if(abs(ss) < 1e-9, 0, ss) AS ss, if(abs(wins_ss) < 1e-9, 0, wins_ss) AS wins_ss) FROM scaled
