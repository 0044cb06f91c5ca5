WITH layers AS (
    SELECT model_name, (generate_subscripts(layers, 1) - 1)::INT AS layer_index, unnest(layers) AS layer
    FROM stored_models
)
SELECT model_name, layer_index, unnest(['kernel', 'bias']) AS tensor,
       unnest([layer.shape, [len(layer.bias)::INT]]) AS shape, unnest([layer.kernel, layer.bias]) AS weights
FROM layers WHERE layer.kind IN ('dense', 'conv')
