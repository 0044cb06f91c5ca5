-- Each logged vector once, with its likeliest class; a damaged vector is null.
SELECT *, (list_position(probs, list_max(probs)) - 1)::INT AS predicted
FROM (SELECT DISTINCT run_id, example_id, task, label,
             CASE WHEN list_bool_and([coalesce(NOT isnan(p), false) FOR p IN probs]) THEN probs END AS probs
      FROM class_scores)
