-- The baseline's prediction per weekday, store and subgroup, for each eight-day fit that ends on fit_end.
-- uses: dense_sales
SELECT fit_end, weekday, store_id, subgroup,
       avg(total_sales) OVER (PARTITION BY fit_end, weekday) + avg(total_sales) OVER (PARTITION BY fit_end, store_id)
       + avg(total_sales) OVER (PARTITION BY fit_end, subgroup) - 2 * avg(total_sales) OVER (PARTITION BY fit_end)
           AS prediction
FROM (SELECT unnest([DATE '2022-12-31', DATE '2024-01-01']) AS fit_end
      UNION SELECT DATE '2023-01-01' + 7 * range::int FROM range(52))
JOIN dense_sales ON sale_date BETWEEN fit_end - 7 AND fit_end
QUALIFY sale_date < fit_end
