-- Revenue for every store, subgroup and day that any baseline is fitted or scored on.
-- uses: store_subgroup_grid, sale_lines
SELECT sale_date, store_id, subgroup, isodow(sale_date)::int AS weekday, coalesce(total_sales, 0) AS total_sales
FROM (SELECT unnest(generate_series(DATE '2022-12-24', DATE '2024-01-01', INTERVAL 1 DAY))::date AS sale_date)
CROSS JOIN store_subgroup_grid
LEFT JOIN (SELECT sale_date, store_id, subgroup, sum(total_sales) AS total_sales FROM sale_lines GROUP BY ALL)
    USING (sale_date, store_id, subgroup)
