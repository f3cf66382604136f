WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(sale_date)), 1, 1), make_date(year(max(sale_date)), 12, 31), INTERVAL 1 DAY
    )) AS d
    FROM house_sells
)
SELECT
    d::DATE AS calendar_date, year(d) AS year, month(d) AS month, day(d) AS day,
    isodow(d) - 1 AS day_of_week, dayofyear(d) AS day_of_year, strftime(d, '%Y-%m') AS yyyy_mm
FROM days
