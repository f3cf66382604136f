-- uses: sale_inputs
SELECT med_inc, ave_rooms, ave_bedrms, population, ave_occup, month, day_of_year, price
FROM sale_inputs
WHERE sale_date BETWEEN '2021-01-06' AND '2021-06-30'
