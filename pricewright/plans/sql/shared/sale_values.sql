-- uses: sale_inputs
-- One row per sale row and input.
SELECT
    sale_id, house_id, sale_date,
    unnest(['med_inc', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'month', 'day_of_year']) AS feature,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS feature_no,
    unnest([med_inc, ave_rooms, ave_bedrms, population, ave_occup, month, day_of_year]) AS value
FROM sale_inputs
