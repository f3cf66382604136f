-- uses: houses, sales, calendar
SELECT houses.*, sale_date, calendar.* EXCLUDE calendar_date, coalesce(is_vacation, false) AS is_vacation, price
FROM houses
LEFT JOIN sales USING (house_id)
LEFT JOIN calendar ON sale_date = calendar_date
LEFT JOIN vacations ON sale_date = vacation_date
