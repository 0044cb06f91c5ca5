WITH cells AS (
    SELECT *, sum(cases) OVER (PARTITION BY run_id, label) AS support,
           sum(cases) OVER (PARTITION BY run_id, predicted) AS predictions
    FROM $class_confusion_matrix QUALIFY label = predicted
), classes AS (
    SELECT run_id, label::TEXT AS line, cases / greatest(predictions, 1) AS precision,
           cases / greatest(support, 1) AS recall, 2 * cases / (predictions + support) AS f1, support::BIGINT AS support
    FROM cells
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', sum(cases) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM cells GROUP BY run_id
