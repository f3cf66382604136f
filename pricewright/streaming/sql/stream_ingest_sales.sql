-- uses: sales
SELECT DISTINCT
    sale_id, house_id, sale_date, price,
    CASE
        WHEN house_id IS NULL THEN 'null_house'
        WHEN sale_date IS NULL THEN 'null_date'
        WHEN year(sale_date) <> 2021 THEN 'outside_calendar'
        ELSE 'ok'
    END AS verdict,
    (recorded_at::DATE - sale_date)::INT AS lag_days
FROM sales
