WITH curves AS (
    SELECT DISTINCT run_id, phase, first_epoch, unnest(['loss', 'accuracy', 'f1']) AS metric,
           unnest([loss, accuracy, f1]) AS train, unnest([val_loss, val_accuracy, val_f1]) AS val
    FROM training_runs
), epochs AS (
    SELECT run_id, phase, metric, (first_epoch + i)::INT AS epoch, nullif(train[i + 1], 'NaN'::DOUBLE) AS train_value,
           nullif(val[i + 1], 'NaN'::DOUBLE) AS val_value
    FROM (SELECT *, unnest(range(greatest(len(train), len(val)))) AS i FROM curves)
)
SELECT *, max(greatest(train_value, val_value)) OVER (PARTITION BY run_id, phase, metric) AS curve_max FROM epochs
