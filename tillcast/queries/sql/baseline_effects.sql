-- uses: dense_sales
WITH panel AS (SELECT * FROM dense_sales WHERE sale_date BETWEEN '2023-12-25' AND '2024-01-01')
SELECT 'intercept' AS factor, 'all' AS level, count(*) AS cells, avg(total_sales) AS effect FROM panel
UNION ALL
SELECT factor, level, count(*), avg(total_sales) - (SELECT avg(total_sales) FROM panel)
FROM (SELECT * REPLACE (weekday::varchar AS weekday) FROM panel)
UNPIVOT (level FOR factor IN (weekday, store_id, subgroup))
GROUP BY factor, level
