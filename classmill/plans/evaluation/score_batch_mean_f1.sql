WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY employee_id) - 1) // 64 AS batch
    FROM $score_cases WHERE split_name = 'val'
), batches AS (
    SELECT run_id, sum(label * predicted) AS tp, sum(label + predicted) AS marked,
           tp / (sum(predicted) + 1e-7) AS p, tp / (sum(label) + 1e-7) AS r
    FROM batched GROUP BY run_id, batch
)
SELECT run_id, count(*) AS batches, avg(2 * p * r / (p + r + 1e-7)) AS batch_f1,
       2 * sum(tp) / greatest(sum(marked), 1) AS overall_f1
FROM batches GROUP BY run_id
