SELECT search_name, trial_id, body ->> 'status' AS status, (body ->> 'score')::DOUBLE AS score,
       (body ->> 'best_step')::INT AS best_step, (v ->> 'tuner/bracket')::INT AS bracket,
       (v ->> 'tuner/round')::INT AS round_index, (v ->> 'tuner/initial_epoch')::INT AS initial_epoch,
       (v ->> 'tuner/epochs')::INT AS final_epoch, v ->> 'tuner/trial_id' AS parent_trial_id,
       (v ->> 'n_layers')::INT AS n_layers, (v ->> 'units_layer_1')::INT AS units_layer_1,
       (v ->> 'units_layer_2')::INT AS units_layer_2, (v ->> 'l2_layer_1')::DOUBLE AS l2_layer_1,
       (v ->> 'l2_layer_2')::DOUBLE AS l2_layer_2, (v ->> 'dropout_layer_1')::DOUBLE AS dropout_layer_1,
       (v ->> 'dropout_layer_2')::DOUBLE AS dropout_layer_2, (v ->> 'lr')::DOUBLE AS lr, v ->> 'optimizer' AS optimizer
FROM (SELECT *, body -> 'hyperparameters' -> 'values' AS v FROM $current_saves)
