-- uses: sale_inputs
WITH chosen AS (
    SELECT * EXCLUDE (house_id, sale_date, price, recorded_at), month < 12 AS trains
    FROM sale_inputs
    WHERE sale_date BETWEEN '2021-01-06' AND '2021-06-30' OR month = 12
)
SELECT
    sale_id,
    if(trains, 'training', 'scoring') AS set_name,
    (COLUMNS(* EXCLUDE (sale_id, trains)) - avg(COLUMNS(* EXCLUDE (sale_id, trains))) FILTER (trains) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (sale_id, trains))) FILTER (trains) OVER (), 0), 1) AS "\0"
FROM chosen
