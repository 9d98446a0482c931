-- uses: sale_lines
SELECT subgroup,
       CASE WHEN sale_date < '2023-01-01' THEN 'train' WHEN sale_date <= '2023-01-08' THEN 'holdout'
            WHEN sale_date > '2023-01-08' THEN 'later' ELSE 'undated' END AS split,
       count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       min(sale_date) AS first_date, max(sale_date) AS last_date, coalesce(sum(total_sales), 0) AS total_sales
FROM sale_lines
GROUP BY ALL
