-- uses: scored_sales
SELECT sale_date, count(*) AS sale_count, count(error) AS pairs, avg(error) AS mean_error, avg(error ** 2) AS mse
FROM (SELECT DISTINCT sale_id, sale_date, error FROM scored_sales)
WHERE year(sale_date) = 2021
GROUP BY ALL
