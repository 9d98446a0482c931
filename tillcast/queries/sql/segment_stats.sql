-- uses: wide_table
SELECT subgroup, region, measure, count(*) AS row_count, count(value) AS value_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS sd_value
FROM wide_table UNPIVOT INCLUDE NULLS (value FOR measure IN (price, quantity, total_sales, costos))
GROUP BY ALL
