-- uses: scored_sales, sale_predictions, housing_stages
WITH contest AS (
    SELECT avg((p.predicted_price - price) ** 2) AS staging_mse, avg(error ** 2) AS production_mse
    FROM scored_sales s
    JOIN sale_predictions p ON s.house_id IS NOT DISTINCT FROM p.house_id AND s.sale_date = p.sale_date
    WHERE serves = 'Staging' AND error IS NOT NULL AND s.sale_date BETWEEN '2021-12-01' AND '2021-12-31'
)
SELECT
    model_version,
    v.model_stage AS stage_before,
    CASE
        WHEN (SELECT staging_mse < production_mse FROM contest) IS NOT TRUE THEN v.model_stage
        WHEN serving.model_stage = 'Staging' THEN 'Production'
        WHEN v.model_stage = 'Production' THEN 'Archived'
        ELSE v.model_stage
    END AS stage_after,
    CASE serving.model_stage
        WHEN 'Staging' THEN (SELECT staging_mse FROM contest)
        WHEN 'Production' THEN (SELECT production_mse FROM contest)
    END AS mse
FROM model_registry v LEFT JOIN housing_stages serving USING (model_version)
WHERE model_name = 'housing'
