-- uses: sale_inputs
WITH judged AS (
    SELECT
        sale_id,
        CASE
            WHEN house_id IS NULL THEN 'null_house'
            WHEN house_id NOT IN (SELECT house_id FROM house_data) THEN 'unknown_house'
            WHEN list_count([med_inc, ave_rooms, ave_bedrms, population, ave_occup]) < 5 THEN 'missing_feature'
            WHEN price IS NULL THEN 'missing_label'
            ELSE 'ok'
        END AS verdict
    FROM sale_inputs
    WHERE sale_date BETWEEN '2021-01-06' AND '2021-06-30'
)
SELECT sale_id, verdict, count(*) AS copies FROM judged GROUP BY ALL
