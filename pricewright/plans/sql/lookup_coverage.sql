-- uses: sale_values
WITH fates AS (
    SELECT
        coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS yyyy_mm,
        feature,
        CASE
            WHEN if(feature_no <= 5, house_id IS NULL, sale_date IS NULL) THEN 'null_key'
            WHEN if(feature_no <= 5, house_id NOT IN (SELECT house_id FROM house_data), year(sale_date) <> 2021)
                THEN 'unknown_key'
            WHEN value IS NULL THEN 'no_value'
            ELSE 'filled'
        END AS fate
    FROM sale_values
)
SELECT
    yyyy_mm, feature,
    count(*) FILTER (fate = 'null_key') AS null_key,
    count(*) FILTER (fate = 'unknown_key') AS unknown_key,
    count(*) FILTER (fate = 'no_value') AS no_value,
    count(*) FILTER (fate = 'filled') AS filled
FROM fates
GROUP BY ALL
