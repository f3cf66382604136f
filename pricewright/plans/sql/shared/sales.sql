SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price)
FROM house_sells
