-- uses: sale_predictions, sound_models
WITH usable AS (
    SELECT model_version, registered_at
    FROM model_registry JOIN sound_models USING (run_id)
    WHERE model_name = 'housing'
      AND list_has_all(
          ['med_inc', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'month', 'day_of_year'], features
      )
),
assigned AS (
    SELECT DISTINCT
        sale_id, house_id, sale_date,
        (SELECT max(model_version) FROM usable WHERE registered_at < sale_date::TIMESTAMP) AS model_version
    FROM house_sells
    WHERE year(sale_date) = 2021
)
SELECT sale_id, s.sale_date, s.model_version, predicted_price
FROM assigned s
LEFT JOIN sale_predictions p
    ON p.model_version = s.model_version AND s.house_id IS NOT DISTINCT FROM p.house_id AND s.sale_date = p.sale_date
