SELECT *, [(layers[i] + 1::BIGINT) * layers[i + 1] FOR i IN range(1, len(layers))] AS layer_sizes
FROM run_models
WHERE len(layers) >= 2 AND layers[1] = len(features) AND layers[-1] = 1
  AND len([w FOR w IN layers IF w > 0]) = len(layers)
  AND list_count(features) = len(features)
  AND len(weights) = list_sum(layer_sizes)
  AND coalesce(len(means), len(features)) = len(features)
  AND coalesce(len(stds), len(features)) = len(features)
  AND len([x FOR x IN list_concat(weights, means, stds) IF x IS NULL OR NOT isfinite(x)]) = 0
