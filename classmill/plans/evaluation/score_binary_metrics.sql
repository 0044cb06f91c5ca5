SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT run_id, split_name,
             count(*) FILTER (label + predicted = 2) AS tp, count(*) FILTER (label < predicted) AS fp,
             count(*) FILTER (label > predicted) AS fn, count(*) FILTER (label + predicted = 0) AS tn
      FROM $score_cases GROUP BY run_id, split_name)
