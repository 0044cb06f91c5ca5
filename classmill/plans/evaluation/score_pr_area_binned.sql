WITH compared AS (
    SELECT *, score > CASE i WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE i / 199 END AS above
    FROM (SELECT *, unnest(range(200)) AS i FROM $score_cases)
), counts AS (
    SELECT run_id, split_name, i, count(*) FILTER (above) AS p, count(*) FILTER (above AND label = 1) AS t,
           sum(label) AS positives
    FROM compared GROUP BY ALL
), steps AS (
    SELECT *, lag(p) OVER up AS lower_p, lag(t) OVER up AS lower_t, (lower_t - t) / nullif(lower_p - p, 0) AS slope
    FROM counts WINDOW up AS (PARTITION BY run_id, split_name ORDER BY i)
)
SELECT run_id, split_name,
       coalesce(sum(slope * (lower_t - t + (t - slope * p) * if(p = 0, 0, ln(lower_p / p))))
                / nullif(max(positives), 0), 0)
           AS pr_area
FROM steps GROUP BY run_id, split_name
