-- uses: records
WITH listed AS (SELECT record_id, list_value(*COLUMNS(* EXCLUDE record_id)) AS numbers FROM records)
SELECT
    record_id,
    list_count(numbers) = len(numbers) AS accepted,
    list_where(
        ['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'latitude', 'longitude',
         'price'],
        [x IS NULL FOR x IN numbers]
    ) AS missing_columns
FROM listed
