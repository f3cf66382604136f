-- uses: recoded_houses, recoded_updates
SELECT * FROM recoded_updates
UNION ALL
SELECT *, NULL FROM recoded_houses ANTI JOIN recoded_updates USING (house_id)
