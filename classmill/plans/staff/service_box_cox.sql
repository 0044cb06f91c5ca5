WITH staff AS (SELECT employee_id, split_name, length_of_service::DOUBLE AS x FROM $split_staff),
counts AS (SELECT x, count(*) AS n FROM staff WHERE split_name = 'train' AND x > 0 GROUP BY x),
tried AS (
    SELECT *, if(exponent = 0, ln(x), (pow(x, exponent) - 1) / exponent) AS y
    FROM (SELECT *, unnest(range(-5000, 5001)) / 1000 AS exponent FROM counts)
), centred AS (
    SELECT *, sum(n * y) OVER same / sum(n) OVER same AS mean FROM tried WINDOW same AS (PARTITION BY exponent)
), best AS (
    SELECT exponent, mean, sum(n * pow(y - mean, 2)) / sum(n) AS variance
    FROM centred GROUP BY exponent, mean HAVING count(*) > 1
    ORDER BY (exponent - 1) * sum(n * ln(x)) - sum(n) / 2 * ln(variance) DESC, exponent LIMIT 1
)
SELECT employee_id, split_name, exponent,
       CASE WHEN x > 0 THEN (if(exponent = 0, ln(x), (pow(x, exponent) - 1) / exponent) - mean) / sqrt(variance) END
           AS service_box_cox
FROM staff LEFT JOIN best ON true
