-- uses: scored_sales
SELECT
    floor(price / 0.25)::BIGINT AS observed_bin,
    floor(predicted_price / 0.25)::BIGINT AS predicted_bin,
    count(*) AS pairs,
    avg(price) AS mean_observed,
    avg(predicted_price) AS mean_predicted
FROM scored_sales
WHERE sale_date BETWEEN '2021-07-01' AND '2021-12-31' AND error IS NOT NULL
GROUP BY ALL
