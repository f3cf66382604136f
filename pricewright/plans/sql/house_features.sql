-- uses: recoded_houses
SELECT * FROM recoded_houses
