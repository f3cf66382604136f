-- uses: scored_sales, houses, winning_updates, networks, housing_stages
WITH changed AS (
    SELECT u.*
    FROM winning_updates u LEFT JOIN houses h USING (house_id)
    WHERE [u.med_inc, u.ave_rooms, u.ave_bedrms, u.population, u.ave_occup]
        IS DISTINCT FROM [h.med_inc, h.ave_rooms, h.ave_bedrms, h.population, h.ave_occup]
),
fed AS (
    SELECT
        sale_id, house_id, predicted_price, centres, scales, stack,
        [
            MAP {
                'med_inc': med_inc, 'ave_rooms': ave_rooms, 'ave_bedrms': ave_bedrms, 'population': population,
                'ave_occup': ave_occup, 'month': month(sale_date), 'day_of_year': dayofyear(sale_date)
            }[f]
            FOR f IN features
        ] AS raw
    FROM (SELECT DISTINCT sale_id, house_id, sale_date, predicted_price FROM scored_sales)
    JOIN changed USING (house_id)
    JOIN networks ON run_id = (SELECT run_id FROM housing_stages WHERE model_stage = 'Production')
    WHERE sale_date BETWEEN '2021-12-01' AND '2021-12-31'
)
SELECT
    sale_id,
    house_id,
    predicted_price AS old_prediction,
    CASE WHEN list_count(raw) = len(raw) THEN list_reduce(
        stack,
        lambda x, layer: [greatest(u.lowest, list_dot_product(u.weights, x) + u.bias) FOR u IN layer],
        list_transform(raw, lambda x, i: (coalesce(x, 0) - centres[i]) / scales[i])
    )[1] END AS new_prediction
FROM fed
