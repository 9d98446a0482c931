-- uses: dense_sales, baseline_predictions
SELECT fit_end AS cutoff, count(*) AS cells, sum(total_sales) AS actual_sales, sum(prediction) AS predicted_sales,
       sqrt(avg(pow(total_sales - prediction, 2))) AS rmse,
       CASE WHEN max(total_sales) > min(total_sales)
            THEN 1 - avg(pow(total_sales - prediction, 2)) / var_pop(total_sales) END AS r_squared
FROM (SELECT fit_end, fit_end + unnest(range(8))::int AS sale_date
      FROM (SELECT DATE '2023-01-01' + 7 * range::int AS fit_end FROM range(52)))
JOIN dense_sales USING (sale_date)
JOIN baseline_predictions USING (fit_end, weekday, store_id, subgroup)
GROUP BY ALL
