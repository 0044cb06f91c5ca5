SELECT run_id, count(*) AS score_count, quantile_cont(score, 0.01) AS p01, quantile_cont(score, 0.25) AS p25,
       quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75, quantile_cont(score, 0.99) AS p99
FROM (SELECT DISTINCT * FROM promotion_scores WHERE NOT isnan(score)) GROUP BY run_id
