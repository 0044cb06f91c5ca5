SELECT run_id, count(*) FILTER (label + predicted = 2) AS tp, count(*) FILTER (label < predicted) AS fp,
       count(*) FILTER (label > predicted) AS fn, count(*) FILTER (label + predicted = 0) AS tn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       avg(-ln(least(greatest(abs(1 - label - score), 1e-7), 1 - 1e-7))) AS cross_entropy
FROM $score_cases GROUP BY run_id
