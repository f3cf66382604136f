-- uses: scored_sales
SELECT DISTINCT sale_id, price, predicted_price, if(recorded_at < TIMESTAMP '2022-01-01', 1, 2) AS load_no
FROM scored_sales
WHERE sale_date BETWEEN '2021-12-01' AND '2021-12-31'
