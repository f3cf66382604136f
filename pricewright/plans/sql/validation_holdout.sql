-- uses: records
SELECT
    record_id,
    row_number() OVER (ORDER BY record_id) AS row_no,
    if(row_no <= 4 * count(*) OVER () // 5, 'train', 'validation') AS split
FROM records
WHERE COLUMNS(*) IS NOT NULL
