-- uses: sale_lines
SELECT subgroup, store_id, sale_date, store_subgroup_date_id, count(*) AS row_count,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(total_sales), 0) AS total_sales,
       avg(price) AS price, avg(base_price) AS base_price, avg(costos) AS costos,
       min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM (SELECT *, 1 + (epoch(loaded_at) >= epoch(DATE '2023-12-01'))::int
                  + (epoch(loaded_at) >= epoch(DATE '2024-01-01'))::int AS delivery
      FROM sale_lines)
GROUP BY ALL
