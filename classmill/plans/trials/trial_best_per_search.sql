SELECT search_name, count(*) OVER (PARTITION BY search_name) AS candidates, trial_id, score, n_layers, units_layer_1,
       units_layer_2, l2_layer_1, l2_layer_2, dropout_layer_1, dropout_layer_2, lr, optimizer
FROM $trial_store_load WHERE status = 'COMPLETED' AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_name ORDER BY score DESC, trial_id) = 1
