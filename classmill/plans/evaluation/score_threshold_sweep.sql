SELECT run_id, percent, count(*) FILTER (label = 1 AND score > percent / 100) AS tp,
       count(*) FILTER (label = 0 AND score > percent / 100) AS fp,
       count(*) FILTER (label = 1 AND score <= percent / 100) AS fn, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT *, unnest(range(10, 90))::INT AS percent FROM $score_cases WHERE split_name = 'val')
GROUP BY run_id, percent
