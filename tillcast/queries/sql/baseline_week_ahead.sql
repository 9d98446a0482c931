-- uses: dense_sales, baseline_predictions
SELECT sale_date, store_id, subgroup, weekday, total_sales, prediction AS forecast
FROM dense_sales
JOIN baseline_predictions USING (weekday, store_id, subgroup)
WHERE fit_end = '2023-01-01' AND sale_date BETWEEN '2023-01-01' AND '2023-01-08'
