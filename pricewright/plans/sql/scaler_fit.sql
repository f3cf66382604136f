-- uses: training_statistics
SELECT feature, feature_no::INT AS feature_no, coalesce(value_count, 0) AS value_count, mean, std, scale
FROM unnest(['med_inc', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'month', 'day_of_year'])
    WITH ORDINALITY AS inputs(feature, feature_no)
LEFT JOIN training_statistics USING (feature)
