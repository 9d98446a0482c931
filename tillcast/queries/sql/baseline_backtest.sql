-- uses: dense_sales, baseline_predictions
SELECT trial, t.fit_end - 7 AS fit_start, t.fit_end, score_start, score_start + 7 AS score_end, count(*) AS cells,
       CASE WHEN max(total_sales) > min(total_sales)
            THEN 1 - avg(pow(total_sales - prediction, 2)) / var_pop(total_sales) END AS r_squared
FROM (VALUES ('next_week', DATE '2023-01-01', DATE '2023-01-01'),
             ('in_sample', DATE '2024-01-01', DATE '2023-12-25')) t(trial, fit_end, score_start)
JOIN dense_sales ON sale_date BETWEEN score_start AND score_start + 7
JOIN baseline_predictions USING (fit_end, weekday, store_id, subgroup)
GROUP BY ALL
