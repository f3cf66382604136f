SELECT DISTINCT
    run_id, param_name, param_value,
    CASE
        WHEN regexp_full_match(param_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(param_value AS DOUBLE))
        THEN try_cast(param_value AS DOUBLE)
    END AS number
FROM run_params
