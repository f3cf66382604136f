-- uses: sales, houses, calendar
SELECT sales.*, med_inc, ave_rooms, ave_bedrms, population, ave_occup, month, day_of_year
FROM sales
LEFT JOIN houses USING (house_id)
LEFT JOIN calendar ON sale_date = calendar_date
