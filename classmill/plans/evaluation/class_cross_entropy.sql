WITH cases AS (
    SELECT run_id, -ln(least(greatest(probs[label + 1]::DOUBLE, 1e-7), 1 - 1e-7)) AS loss,
           count(*) OVER run / count(DISTINCT label) OVER run / count(*) OVER (PARTITION BY run_id, label) AS w
    FROM $class_cases WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, count(*) AS cases, avg(loss) AS cross_entropy, avg(w * loss) AS weighted_cross_entropy
FROM cases GROUP BY run_id
