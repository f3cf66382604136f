-- uses: sales
WITH sale_checks AS (
    SELECT
        count(*) AS checked,
        count(*) FILTER (house_id IS NULL) AS null_house,
        count(house_id) FILTER (house_id NOT IN (SELECT house_id FROM house_data)) AS unknown_house,
        count(*) FILTER (sale_date IS NULL) AS null_date,
        count(*) FILTER (year(sale_date) <> 2021) AS outside_calendar,
        count(*) FILTER (price IS NULL) AS no_price,
        count(*) - count(DISTINCT sale_id) AS repeated_sale,
        (SELECT count(*) FROM sales LEFT JOIN vacations ON sale_date = vacation_date) - count(*) AS vacation_fanout
    FROM sales
)
SELECT check_name, found, checked
FROM (UNPIVOT sale_checks ON COLUMNS(* EXCLUDE checked) INTO NAME check_name VALUE found)
UNION ALL
SELECT 'unsold_house', (SELECT count(*) FROM house_data ANTI JOIN sales USING (house_id)), count(*)
FROM house_data
