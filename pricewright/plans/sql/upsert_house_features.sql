-- uses: recoded_houses, recoded_updates
WITH revised AS (SELECT * EXCLUDE update_id FROM recoded_updates),
altered AS (FROM revised EXCEPT FROM recoded_houses)
SELECT *, if(house_id IN (SELECT house_id FROM house_data), 'updated', 'inserted') AS outcome FROM altered
UNION ALL
SELECT *, 'unchanged' FROM recoded_houses ANTI JOIN altered USING (house_id)
