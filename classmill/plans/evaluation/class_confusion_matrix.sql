WITH cases AS $class_cases, classes AS (SELECT DISTINCT run_id, unnest([label, predicted]) AS class FROM cases)
SELECT run_id, label, predicted, count(example_id) AS cases
FROM (SELECT run_id, class AS label FROM classes) JOIN (SELECT run_id, class AS predicted FROM classes) USING (run_id)
LEFT JOIN cases USING (run_id, label, predicted) GROUP BY run_id, label, predicted
