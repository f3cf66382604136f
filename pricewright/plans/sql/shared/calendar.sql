SELECT
    d::DATE AS calendar_date, year(d) AS year, month(d) AS month, day(d) AS day,
    isodow(d) - 1 AS day_of_week, dayofyear(d) AS day_of_year
FROM generate_series(DATE '2021-01-01', DATE '2021-12-31', INTERVAL 1 DAY) AS days(d)
