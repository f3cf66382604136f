-- uses: records, networks
WITH fed AS (
    SELECT
        record_id, price, centres, scales, stack,
        [
            MAP {
                'med_inc': med_inc, 'house_age': house_age, 'ave_rooms': ave_rooms, 'ave_bedrms': ave_bedrms,
                'population': population, 'ave_occup': ave_occup, 'latitude': latitude, 'longitude': longitude
            }[f]
            FOR f IN features
        ] AS raw
    FROM records
    JOIN networks
        ON run_id = (SELECT run_id FROM model_registry WHERE model_name = 'housing_tuned' AND model_version = 2)
)
SELECT
    record_id,
    price,
    CASE WHEN list_count(raw) = len(raw) THEN list_reduce(
        stack,
        lambda x, layer: [greatest(u.lowest, list_dot_product(u.weights, x) + u.bias) FOR u IN layer],
        list_transform(raw, lambda x, i: (coalesce(x, 0) - centres[i]) / scales[i])
    )[1] END AS predicted_price
FROM fed
