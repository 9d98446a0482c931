-- uses: wide_table
SELECT sale_date, region, category, weekday, coalesce(sum(total_sales), 0) AS total_sales
FROM wide_table
WHERE sale_date BETWEEN '2021-01-01' AND '2023-12-31'
GROUP BY ALL
