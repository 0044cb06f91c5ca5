WITH named AS (
    SELECT search_name, trial_id, unnest(json_keys(body, '$.metrics.metrics')) AS metric,
           unnest(json_extract(body, '$.metrics.metrics.*')) AS entry
    FROM $current_saves
)
SELECT search_name, trial_id, metric, entry ->> 'direction' AS direction,
       (entry ->> '$.observations[#-1].step')::INT AS step,
       (entry ->> '$.observations[#-1].value[0]')::DOUBLE AS observed
FROM named
