-- The newest save with a complete JSON object, of every trial in its search's newest attempt.
SELECT * FROM (SELECT * FROM trial_files QUALIFY started_at = max(started_at) OVER (PARTITION BY search_name))
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
QUALIFY row_number() OVER (PARTITION BY search_name, trial_id ORDER BY saved_at DESC, save_id DESC) = 1
