WITH points AS (
    SELECT DISTINCT run_id, dense_rank() OVER down AS point, score AS threshold, avg(label) OVER down AS precision,
           sum(label) OVER down / nullif(sum(label) OVER (PARTITION BY run_id), 0) AS recall
    FROM $score_cases WHERE split_name = 'test'
    WINDOW down AS (PARTITION BY run_id ORDER BY score DESC) QUALIFY recall IS NOT NULL
)
SELECT * FROM points UNION ALL SELECT run_id, 0, NULL, 1, 0 FROM points WHERE point = 1
