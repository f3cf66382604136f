-- uses: scored_sales, recoded_houses
WITH segmented AS (
    SELECT *, sale_date IN (SELECT vacation_date FROM vacations WHERE is_vacation) AS is_vacation
    FROM scored_sales JOIN recoded_houses USING (house_id)
    WHERE year(sale_date) = 2021 AND error IS NOT NULL
)
SELECT
    house_age, location, is_vacation,
    count(*) AS pairs, avg(price) AS mean_price, avg(error) AS mean_error, avg(error ** 2) AS mse
FROM segmented
GROUP BY ALL
