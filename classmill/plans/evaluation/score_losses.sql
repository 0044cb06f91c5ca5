WITH cases AS (
    SELECT *, abs(1 - label - least(greatest(score, 1e-7), 1 - 1e-7)) AS p,
           count(*) OVER whole / count(DISTINCT label) OVER whole
               / count(*) OVER (PARTITION BY run_id, split_name, label) AS w
    FROM $score_cases WINDOW whole AS (PARTITION BY run_id, split_name)
)
SELECT run_id, split_name, count(*) AS cases, avg(-ln(p)) AS cross_entropy, avg(-w * ln(p)) AS weighted_cross_entropy,
       avg(-if(label = 1, 0.25, 0.75) * pow(1 - p, 2) * ln(p)) AS focal_loss
FROM cases GROUP BY run_id, split_name
