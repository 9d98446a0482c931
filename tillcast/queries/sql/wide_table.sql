-- uses: sale_lines, store_dimension, calendar_days
SELECT store_subgroup_date_id, l.store_id, subgroup, l.sale_date, price, quantity, total_sales,
       brand_house, store_name, city, state, zip, store_type, region, store_cluster,
       opendate, closedate, loyalty_count, non_loyalty_count,
       product_name, category, product_group, brand, price_group_id, price_group_name, group_type, base_price, costos,
       price - base_price AS price_diff, price / nullif(base_price, 0) AS price_ratio,
       price - costos AS profit_diff, price / nullif(costos, 0) AS profit_ratio,
       day, weekday, month, year, days_since_start, floor((l.sale_date - opendate) / 365)::int AS years_since_open,
       estacion, day_sin, day_cos, weekday_sin, weekday_cos, month_sin, month_cos
FROM sale_lines l
LEFT JOIN store_dimension s ON s.store_id = l.store_id
JOIN calendar_days c ON c.sale_date IS NOT DISTINCT FROM l.sale_date
