-- uses: sale_inputs, sale_predictions
SELECT s.* EXCLUDE recorded_at, predicted_price
FROM sale_inputs s
LEFT JOIN (FROM sale_predictions WHERE serves = 'None') p
    ON s.house_id IS NOT DISTINCT FROM p.house_id AND s.sale_date = p.sale_date
WHERE s.sale_date BETWEEN '2021-12-01' AND '2021-12-31'
