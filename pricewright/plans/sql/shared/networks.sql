-- uses: sound_models
-- Each sound model as a list of layers, whose units have their weights, a bias and a lowest output.
SELECT
    run_id,
    features,
    [coalesce(means[i], 0) FOR i IN range(1, len(features) + 1)] AS centres,
    [coalesce(nullif(stds[i], 0), 1) FOR i IN range(1, len(features) + 1)] AS scales,
    [
        [
            {
                'weights': [weights[layer.skipped + i * layer.units + unit] FOR i IN range(layer.inputs)],
                'bias': weights[layer.skipped + layer.inputs * layer.units + unit],
                'lowest': layer.lowest
            }
            FOR unit IN range(1, layer.units + 1)
        ]
        FOR layer IN [
            {
                'inputs': layers[n],
                'units': layers[n + 1],
                'skipped': coalesce(list_sum(layer_sizes[:n - 1]), 0)::BIGINT,
                'lowest': if(n = len(layer_sizes), '-inf'::DOUBLE, 0)
            }
            FOR n IN range(1, len(layers))
        ]
    ] AS stack
FROM sound_models
