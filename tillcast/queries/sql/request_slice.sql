-- uses: expanded_requests
SELECT store_subgroup_date_id, store_id, subgroup, sale_date, store_cluster, region, store_type, brand_house,
       estacion, day, weekday, month, year, day_sin, day_cos, weekday_sin, weekday_cos, month_sin, month_cos,
       loyalty_count, non_loyalty_count, days_since_start
FROM expanded_requests
WHERE subgroup = 'Baseball' AND region = 'North'
