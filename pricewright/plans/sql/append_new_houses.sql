-- uses: houses, records
SELECT house_id, NULL::BIGINT AS record_id, * EXCLUDE house_id
FROM houses
UNION ALL
SELECT (SELECT coalesce(max(house_id), -1) FROM houses) + row_number() OVER (ORDER BY record_id), * EXCLUDE price
FROM records
