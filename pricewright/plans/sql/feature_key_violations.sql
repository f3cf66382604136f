WITH keys AS (
    SELECT 'house_data' AS candidate, house_id, NULL::DATE AS key_date, house_id IS NULL AS has_null FROM house_data
    UNION ALL SELECT 'house_updates', house_id, NULL, house_id IS NULL FROM house_updates
    UNION ALL SELECT 'house_sells', house_id, sale_date, house_id IS NULL OR sale_date IS NULL FROM house_sells
    UNION ALL SELECT 'vacations', NULL, vacation_date, vacation_date IS NULL FROM vacations
)
SELECT candidate, house_id, key_date, count(*) AS row_count, if(has_null, 'null_key', 'repeated') AS violation
FROM keys
GROUP BY candidate, house_id, key_date, has_null
HAVING has_null OR count(*) > 1
