-- uses: sales, sale_predictions
WITH side_by_side AS (
    SELECT
        house_id,
        sale_date,
        min(predicted_price) FILTER (serves = 'None') AS none_prediction,
        min(predicted_price) FILTER (serves = 'Staging') AS staging_prediction,
        min(predicted_price) FILTER (serves = 'Production') AS production_prediction,
        CASE WHEN count(*) >= 2 THEN max(predicted_price) - min(predicted_price) END AS spread
    FROM sale_predictions
    WHERE serves IN ('None', 'Staging', 'Production')
    GROUP BY house_id, sale_date
)
SELECT sale_id, price, none_prediction, staging_prediction, production_prediction, spread
FROM sales s
LEFT JOIN side_by_side p ON s.house_id IS NOT DISTINCT FROM p.house_id AND s.sale_date = p.sale_date
WHERE s.sale_date BETWEEN '2021-12-01' AND '2021-12-31'
