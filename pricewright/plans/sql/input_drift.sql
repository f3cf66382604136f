-- uses: sale_values, training_statistics
SELECT
    month(sale_date) AS month,
    feature,
    count(value) AS value_count,
    (avg(value) - any_value(mean)) / any_value(scale) AS mean_shift,
    stddev_pop(value) / any_value(scale) AS std_ratio,
    count(*) FILTER (value < lowest OR value > highest) AS outside_count
FROM sale_values
LEFT JOIN training_statistics USING (feature)
WHERE year(sale_date) = 2021 AND feature_no <= 5
GROUP BY ALL
