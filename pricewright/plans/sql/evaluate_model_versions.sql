-- uses: sales, sale_predictions
WITH measured AS (
    SELECT
        model_version,
        count(*) AS pairs,
        avg((predicted_price - price) ** 2) AS mse,
        avg(abs(predicted_price - price)) AS mae,
        row_number() OVER (ORDER BY round(mse, 9), model_version DESC)::INT AS place
    FROM sales s
    JOIN sale_predictions p ON s.house_id IS NOT DISTINCT FROM p.house_id AND s.sale_date = p.sale_date
    WHERE price IS NOT NULL AND s.sale_date BETWEEN '2021-07-01' AND '2021-12-31'
    GROUP BY model_version
)
SELECT model_version, model_stage, coalesce(pairs, 0) AS pairs, mse, mae, place
FROM model_registry LEFT JOIN measured USING (model_version)
WHERE model_name = 'housing'
