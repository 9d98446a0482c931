SELECT transaction_id, sale_date, store_id, sku, subgroup, price, quantity, total_sales
FROM transactions
JOIN (SELECT store_id, list_sort(list(total_sales))[floor((count(*) - 1) * 0.25 + 0.5)::bigint + 1] AS q1,
             list_sort(list(total_sales))[floor((count(*) - 1) * 0.75 + 0.5)::bigint + 1] AS q3
      FROM transactions WHERE total_sales IS NOT NULL GROUP BY ALL) USING (store_id)
WHERE total_sales BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6
