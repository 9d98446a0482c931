-- uses: daily_panel
WITH days AS (SELECT * FROM daily_panel WHERE sale_date IS NOT NULL)
SELECT subgroup, store_id, sale_date, store_subgroup_date_id, quantity, total_sales, price,
       price / nullif(base_price, 0) AS avg_price_ratio, price / nullif(costos, 0) AS avg_profit_ratio
FROM days
JOIN (SELECT subgroup, store_id, list_sort(list(total_sales))[floor((count(*) - 1) * 0.25 + 0.5)::bigint + 1] AS q1,
             list_sort(list(total_sales))[floor((count(*) - 1) * 0.75 + 0.5)::bigint + 1] AS q3
      FROM days GROUP BY ALL) USING (subgroup, store_id)
WHERE total_sales BETWEEN q1 - 3.5 * (q3 - q1) - 1e-6 AND q3 + 3.5 * (q3 - q1) + 1e-6
