-- uses: houses
SELECT
    house_id,
    med_inc,
    CASE
        WHEN house_age IS NULL OR house_age < 0 THEN 'Unknown'
        WHEN house_age < 5 THEN '0-5'
        WHEN house_age < 20 THEN '5-20'
        WHEN house_age < 40 THEN '20-40'
        ELSE '40+'
    END AS house_age,
    ave_rooms, ave_bedrms, population, ave_occup,
    if(latitude BETWEEN 37 AND 38, 'Downtown', 'Metro') AS location
FROM houses
