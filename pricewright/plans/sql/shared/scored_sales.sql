-- uses: sales, sale_predictions
-- Every sale row with the Production model's prediction.
SELECT s.*, p.predicted_price, p.unscaled_price, p.predicted_price - s.price AS error
FROM sales s
LEFT JOIN (FROM sale_predictions WHERE serves = 'Production') p
    ON s.house_id IS NOT DISTINCT FROM p.house_id AND s.sale_date IS NOT DISTINCT FROM p.sale_date
