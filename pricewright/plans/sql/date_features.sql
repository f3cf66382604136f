-- uses: calendar
SELECT *, calendar_date IN (SELECT vacation_date FROM vacations WHERE is_vacation) AS is_vacation
FROM calendar
