SELECT search_name, trial_id, started_at, save_id, body ->> 'status' AS status,
       (body ->> 'score')::DOUBLE AS score
FROM $current_saves
