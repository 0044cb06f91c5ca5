SELECT search_name, trial_id, bracket, round_index, score,
       row_number() OVER (PARTITION BY search_name, bracket, round_index ORDER BY score DESC, trial_id)::INT
           AS position,
       ceil(ceil(1 + round(log(3, max_epochs), 12)) * pow(3, bracket - round_index - 1) / (bracket + 1))::INT AS places,
       position <= places AS promoted
FROM $trial_store_load JOIN $current_saves USING (search_name, trial_id)
WHERE status = 'COMPLETED' AND score IS NOT NULL AND round_index < bracket
