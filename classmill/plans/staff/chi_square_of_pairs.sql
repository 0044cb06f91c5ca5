-- Chi-square and Cramer's V over the full contingency tables of `pairs` (column_a, column_b, a, b).
WITH observed AS (SELECT *, count(*) AS o FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL),
margins_a AS (SELECT column_a, column_b, a, sum(o) AS margin_a FROM observed GROUP BY ALL),
margins_b AS (SELECT column_a, column_b, b, sum(o) AS margin_b FROM observed GROUP BY ALL),
totals AS (
    SELECT column_a, column_b, sum(o)::BIGINT AS pair_count, count(DISTINCT a) AS levels_a,
           count(DISTINCT b) AS levels_b
    FROM observed GROUP BY ALL
), cells AS (
    SELECT *, margin_a * margin_b / pair_count AS e, if(levels_a = 2 AND levels_b = 2, 0.5, 0) AS shrink
    FROM margins_a JOIN margins_b USING (column_a, column_b) JOIN totals USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, a, b)
), summed AS (
    SELECT column_a, column_b, pair_count, levels_a, levels_b,
           sum(pow(greatest(abs(coalesce(o, 0) - e) - shrink, 0), 2) / e) AS chi_square
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT DISTINCT column_a, column_b, 0, 0, 0, 0 FROM pairs ANTI JOIN totals USING (column_a, column_b)
)
SELECT *, CASE WHEN least(levels_a, levels_b) > 1
               THEN sqrt(chi_square / pair_count / (least(levels_a, levels_b) - 1)) END AS cramers_v
FROM summed
