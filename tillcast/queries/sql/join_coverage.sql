-- uses: store_dimension, sale_lines
SELECT lines.* EXCLUDE (line_sales), wide_rows, line_sales, wide_sales
FROM (
    SELECT t.subgroup, count(*) AS line_count,
           count(*) FILTER (s.store_id IS NULL) AS no_store,
           count(s.store_id) FILTER (store_cluster IS NULL) AS no_cluster,
           count(s.store_id) FILTER (loyalty_count IS NULL) AS no_customers,
           count(*) FILTER (m.sku IS NULL) AS no_product,
           count(m.sku) FILTER (m.sku NOT IN (SELECT sku FROM product_groups)) AS no_price_group,
           coalesce(sum(total_sales), 0) AS line_sales
    FROM transactions t
    LEFT JOIN store_dimension s ON s.store_id = t.store_id
    LEFT JOIN product_master m ON m.sku = t.sku AND m.subgroup = t.subgroup
    GROUP BY t.subgroup) lines
JOIN (SELECT subgroup, count(*) AS wide_rows, coalesce(sum(total_sales), 0) AS wide_sales
      FROM sale_lines GROUP BY ALL) wide ON wide.subgroup IS NOT DISTINCT FROM lines.subgroup
