-- uses: sales, recoded_houses, calendar
WITH days AS (
    SELECT *, calendar_date IN (SELECT vacation_date FROM vacations WHERE is_vacation) AS is_vacation FROM calendar
)
SELECT sale_id, sales.house_id, sale_date, recoded_houses.* EXCLUDE house_id, days.* EXCLUDE calendar_date, price
FROM sales
LEFT JOIN recoded_houses ON sales.house_id = recoded_houses.house_id
LEFT JOIN days ON sale_date = calendar_date
