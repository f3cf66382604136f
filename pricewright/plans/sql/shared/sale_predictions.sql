-- uses: sale_inputs, networks, housing_stages
-- What each version of 'housing' predicts for each house and day with a sale, where it predicts anything.
WITH offers AS (
    SELECT DISTINCT
        house_id, sale_date, [med_inc, ave_rooms, ave_bedrms, population, ave_occup, month, day_of_year] AS offered
    FROM sale_inputs
),
versions AS (
    SELECT
        model_version, housing_stages.model_stage AS serves, centres, scales, stack,
        [
            list_position(['med_inc', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'month', 'day_of_year'], f)
            FOR f IN features
        ] AS places
    FROM model_registry
    JOIN networks USING (run_id)
    LEFT JOIN housing_stages USING (model_version)
    WHERE model_name = 'housing'
)
SELECT
    model_version, serves, house_id, sale_date,
    list_reduce(
        stack,
        lambda x, layer: [greatest(u.lowest, list_dot_product(u.weights, x) + u.bias) FOR u IN layer],
        list_transform(places, lambda place, i: (coalesce(offered[place], 0) - centres[i]) / scales[i])
    )[1] AS predicted_price,
    list_reduce(
        stack,
        lambda x, layer: [greatest(u.lowest, list_dot_product(u.weights, x) + u.bias) FOR u IN layer],
        [coalesce(offered[place], 0) FOR place IN places]
    )[1] AS unscaled_price
FROM offers
JOIN versions ON list_count([offered[place] FOR place IN places]) = len(places)
