-- uses: sale_lines
SELECT subgroup, isodow(sale_date)::int AS weekday, day(sale_date)::int AS day, count(*) AS row_count,
       avg(quantity) AS quantity, avg(price) AS price, avg(base_price) AS base_price, avg(costos) AS costos
FROM sale_lines
WHERE subgroup IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
