-- uses: dense_sales
SELECT * FROM dense_sales WHERE sale_date BETWEEN '2022-12-25' AND '2023-01-01'
