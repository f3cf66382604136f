-- uses: scored_sales, housing_stages
SELECT
    sale_id, house_id, sale_date, price,
    (SELECT model_version FROM housing_stages WHERE model_stage = 'Production') AS model_version,
    predicted_price
FROM scored_sales
