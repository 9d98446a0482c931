-- uses: split_requests, store_dimension, calendar_days
SELECT r.*, brand_house, city, state, store_type, region, store_cluster,
       opendate, closedate, loyalty_count, non_loyalty_count,
       day, weekday, month, year, days_since_start, floor((r.sale_date - opendate) / 365)::int AS years_since_open,
       estacion, day_sin, day_cos, weekday_sin, weekday_cos, month_sin, month_cos
FROM split_requests r
LEFT JOIN store_dimension s ON s.store_id = r.store_id
JOIN calendar_days c ON c.sale_date IS NOT DISTINCT FROM r.sale_date
