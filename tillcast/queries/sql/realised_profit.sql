-- uses: daily_panel
SELECT subgroup, count(*) AS row_count, count(costos) AS costed_rows, sum(total_sales) AS total_sales,
       coalesce(sum(total_sales - costos * quantity), 0) AS profit
FROM daily_panel
WHERE subgroup IS NOT NULL AND sale_date BETWEEN '2023-01-01' AND '2023-01-08'
GROUP BY ALL
