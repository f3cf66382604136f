-- uses: recoded_houses, calendar
WITH days AS (
    SELECT *, calendar_date IN (SELECT vacation_date FROM vacations WHERE is_vacation) AS is_vacation FROM calendar
),
house_counts AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM recoded_houses
),
day_counts AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM days),
counted AS (
    FROM (UNPIVOT house_counts ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    FROM (UNPIVOT day_counts ON COLUMNS(*) INTO NAME column_name VALUE counts)
),
listed(table_name, description, names) AS (
    VALUES
        ('house_features', 'House Features',
         ['house_id', 'med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'location']),
        ('date_features', 'Date Features',
         ['calendar_date', 'year', 'month', 'day', 'day_of_week', 'day_of_year', 'is_vacation'])
)
SELECT
    table_name, column_name, list_position(names, column_name) AS column_no, column_no = 1 AS is_key, description,
    counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM listed JOIN counted ON list_contains(names, column_name)
