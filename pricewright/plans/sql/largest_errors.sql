-- uses: scored_sales
SELECT
    month(sale_date) AS month,
    row_number() OVER (PARTITION BY month ORDER BY round(abs(error), 6) DESC, sale_id)::INT AS place,
    sale_id, house_id, price, predicted_price
FROM (SELECT DISTINCT * EXCLUDE unscaled_price FROM scored_sales)
WHERE year(sale_date) = 2021 AND error IS NOT NULL
QUALIFY place <= 20
