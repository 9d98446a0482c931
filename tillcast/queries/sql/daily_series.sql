-- uses: sale_lines
SELECT subgroup, sale_date, (sale_date - min(sale_date) OVER (PARTITION BY subgroup))::int AS days_since_first_sale,
       avg(price) AS price, coalesce(sum(quantity), 0) AS quantity, coalesce(sum(total_sales), 0) AS total_sales
FROM sale_lines
WHERE subgroup IS NOT NULL AND sale_date IS NOT NULL
GROUP BY subgroup, sale_date
