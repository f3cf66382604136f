-- uses: sales
SELECT row_number() OVER (ORDER BY sale_date, sale_id)::INT AS row_no, sale_id, house_id, sale_date, price
FROM sales
WHERE sale_date BETWEEN '2021-01-06' AND '2021-06-30'
QUALIFY row_no <= 1000
