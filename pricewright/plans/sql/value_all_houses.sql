-- uses: houses, networks, housing_stages
WITH fed AS (
    SELECT
        house_id, model_version, centres, scales, stack,
        [
            MAP {
                'med_inc': med_inc, 'ave_rooms': ave_rooms, 'ave_bedrms': ave_bedrms, 'population': population,
                'ave_occup': ave_occup, 'month': 12, 'day_of_year': 365
            }[f]
            FOR f IN features
        ] AS raw
    FROM houses
    JOIN (FROM housing_stages JOIN networks USING (run_id)) ON model_stage = 'Production'
)
SELECT
    house_id,
    DATE '2021-12-31' AS valuation_date,
    model_version,
    CASE WHEN list_count(raw) = len(raw) THEN list_reduce(
        stack,
        lambda x, layer: [greatest(u.lowest, list_dot_product(u.weights, x) + u.bias) FOR u IN layer],
        list_transform(raw, lambda x, i: (coalesce(x, 0) - centres[i]) / scales[i])
    )[1] END AS predicted_price
FROM fed
