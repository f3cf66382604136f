-- uses: scored_sales
WITH windows(window_name, first_day, last_day) AS (
    VALUES
        ('training', DATE '2021-01-06', DATE '2021-06-30'),
        ('later', DATE '2021-07-01', DATE '2021-11-30'),
        ('scoring', DATE '2021-12-01', DATE '2021-12-31')
)
SELECT
    window_name,
    count(sale_id) AS sale_rows,
    count(error) AS pairs,
    avg(error ** 2) AS mse,
    sqrt(mse) AS rmse,
    avg(abs(error)) AS mae,
    1 - mse / nullif(var_pop(price) FILTER (error IS NOT NULL), 0) AS r2
FROM windows LEFT JOIN scored_sales ON sale_date BETWEEN first_day AND last_day
GROUP BY window_name
