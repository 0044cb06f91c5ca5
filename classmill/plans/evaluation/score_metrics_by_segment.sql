SELECT run_id, attribute, segment, count(*) AS cases, avg(label) AS promoted_share, avg(predicted) AS predicted_share,
       sum(label * predicted) / greatest(sum(predicted), 1) AS precision,
       sum(label * predicted) / greatest(sum(label), 1) AS recall,
       2 * sum(label * predicted) / greatest(sum(label + predicted), 1) AS f1
FROM (SELECT *, unnest(['gender', 'department']) AS attribute, unnest([gender, department]) AS segment
      FROM $score_cases WHERE split_name = 'test')
GROUP BY run_id, attribute, segment
