-- uses: sales, sale_predictions, housing_stages, sound_models
WITH filled AS (
    SELECT
        request_id,
        [coalesce(start_date, '2021-12-01'), coalesce(end_date, '2021-12-31')] AS texts,
        [try_cast(t AS DATE) FOR t IN texts IF len(t) = 10 AND try_cast(t AS DATE)::VARCHAR = t] AS days,
        coalesce(model_stage, 'None') AS model_stage
    FROM score_requests
),
judged AS (
    SELECT
        request_id, days, model_version,
        CASE
            WHEN len(days) < 2 THEN 'bad_date'
            WHEN days[1] > days[2] THEN 'bad_range'
            WHEN model_stage NOT IN ('None', 'Staging', 'Production') THEN 'bad_stage'
            WHEN model_version IS NULL THEN 'no_model'
            ELSE 'ok'
        END AS outcome
    FROM filled LEFT JOIN (FROM housing_stages SEMI JOIN sound_models USING (run_id)) USING (model_stage)
),
served AS (
    SELECT
        request_id, r.model_version,
        count(sale_id) AS sale_rows, count(predicted_price) AS scored_rows, avg(predicted_price) AS mean_prediction
    FROM judged r
    LEFT JOIN sales s ON s.sale_date BETWEEN days[1] AND days[2]
    LEFT JOIN (FROM sale_predictions WHERE serves IS NOT NULL) p
        ON p.model_version = r.model_version
        AND s.house_id IS NOT DISTINCT FROM p.house_id AND s.sale_date = p.sale_date
    WHERE outcome = 'ok'
    GROUP BY ALL
)
SELECT request_id, outcome, served.* EXCLUDE request_id
FROM judged LEFT JOIN served USING (request_id)
