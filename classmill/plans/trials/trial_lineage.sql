WITH RECURSIVE trials AS $trial_store_load, chains AS (
    SELECT search_name, trial_id, trial_id AS root_trial_id, 0 AS ancestors,
           final_epoch - initial_epoch AS chain_epochs,
           score, score AS root_score, parent_trial_id, round_index
    FROM trials
    UNION ALL
    SELECT c.search_name, c.trial_id, p.trial_id, c.ancestors + 1, c.chain_epochs + p.final_epoch - p.initial_epoch,
           c.score, p.score, p.parent_trial_id, p.round_index
    FROM chains c JOIN trials p
      ON p.search_name = c.search_name AND p.trial_id = c.parent_trial_id AND p.round_index < c.round_index
)
SELECT * EXCLUDE (parent_trial_id, round_index), parent_trial_id IS NOT NULL AS broken FROM chains
QUALIFY ancestors = max(ancestors) OVER (PARTITION BY search_name, trial_id)
