-- uses: wide_table
SELECT subgroup, store_id, sale_date, store_subgroup_date_id, coalesce(sum(quantity), 0) AS quantity,
       region, store_cluster, store_type, brand_house, estacion, day, weekday, month, year, days_since_start,
       avg(price) AS price, coalesce(sum(total_sales), 0) AS total_sales,
       avg(base_price) AS base_price, avg(costos) AS costos,
       avg(loyalty_count) AS loyalty_count, avg(non_loyalty_count) AS non_loyalty_count,
       day_sin, day_cos, weekday_sin, weekday_cos, month_sin, month_cos
FROM wide_table
GROUP BY ALL
