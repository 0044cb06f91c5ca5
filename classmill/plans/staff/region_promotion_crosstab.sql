SELECT region, label::TEXT AS is_promoted, count(*) FILTER (promoted = label) AS row_count
FROM (SELECT region, is_promoted AS promoted, unnest((SELECT list(DISTINCT is_promoted) FROM employees)) AS label
      FROM employees)
GROUP BY region, label
