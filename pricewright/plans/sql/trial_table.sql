-- uses: trials
SELECT * EXCLUDE started_at FROM trials
