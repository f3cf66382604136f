-- uses: sale_values
SELECT
    feature, count(value) AS value_count, avg(value) AS mean, min(value) AS lowest, max(value) AS highest,
    if(lowest = highest, 0, stddev_pop(value)) AS std,
    if(lowest = highest, 1, stddev_pop(value)) AS scale
FROM sale_values
WHERE sale_date BETWEEN '2021-01-06' AND '2021-06-30'
GROUP BY feature
