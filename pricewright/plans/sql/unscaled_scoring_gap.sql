-- uses: scored_sales
SELECT
    sale_date,
    count(*) AS scored_rows,
    avg(predicted_price) AS mean_scaled,
    avg(unscaled_price) AS mean_unscaled,
    avg(abs(predicted_price - unscaled_price)) AS mean_gap,
    max(abs(predicted_price - unscaled_price)) AS max_gap
FROM scored_sales
WHERE sale_date BETWEEN '2021-12-01' AND '2021-12-31' AND predicted_price IS NOT NULL
GROUP BY ALL
