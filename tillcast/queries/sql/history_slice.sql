-- uses: wide_table
SELECT store_subgroup_date_id, store_id, subgroup, sale_date, store_cluster, region, store_type, brand_house, category,
       estacion, day, weekday, month, year, day_sin, day_cos, weekday_sin, weekday_cos, month_sin, month_cos,
       loyalty_count, non_loyalty_count, base_price, costos, price, quantity, total_sales
FROM wide_table
WHERE subgroup = 'Baseball' AND region = 'North'
