-- uses: sales
SELECT
    coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS yyyy_mm,
    count(*) AS row_count,
    count(DISTINCT sale_id) AS sale_count,
    count(*) FILTER (recorded_at >= TIMESTAMP '2021-12-01') AS second_load_rows,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    sum(price) AS price_sum
FROM sales
GROUP BY ALL
