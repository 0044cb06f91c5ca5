WITH runs AS (
    SELECT DISTINCT run_id, phase, first_epoch, if(task = 'promotion', 'val_f1', 'val_loss') AS monitor,
           if(task = 'promotion', val_f1, val_loss) AS watched, if(task = 'promotion', 1, -1) AS direction
    FROM training_runs
), entries AS (
    SELECT * EXCLUDE (watched), (first_epoch + generate_subscripts(watched, 1) - 1)::INT AS epoch, unnest(watched) AS x
    FROM runs
), judged AS (
    SELECT *, max(direction * x) FILTER (NOT isnan(x)) OVER earlier AS record,
           NOT isnan(x) AND coalesce(direction * x > record, true) AS improves
    FROM entries
    WINDOW earlier AS (PARTITION BY run_id, phase ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), waiting AS (
    SELECT *, max(epoch) FILTER (improves) OVER so_far AS best_epoch,
           max_by(x, epoch) FILTER (improves) OVER so_far AS best_value,
           epoch - coalesce(best_epoch, first_epoch - 1) = 5 AS stopped
    FROM judged WINDOW so_far AS (PARTITION BY run_id, phase ORDER BY epoch)
)
SELECT run_id, phase, monitor, stopped, epoch AS stop_epoch, best_epoch, best_value FROM waiting
QUALIFY row_number() OVER (PARTITION BY run_id, phase ORDER BY stopped DESC, if(stopped, epoch, -epoch)) = 1
