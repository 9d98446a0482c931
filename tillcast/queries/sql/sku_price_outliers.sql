SELECT transaction_id, sale_date, store_id, sku, price,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN price < q1 THEN 'low' ELSE 'high' END AS side
FROM transactions
JOIN (SELECT sku, list_sort(list(price))[floor((count(*) - 1) * 0.25 + 0.5)::bigint + 1] AS q1,
             list_sort(list(price))[floor((count(*) - 1) * 0.75 + 0.5)::bigint + 1] AS q3
      FROM transactions WHERE price IS NOT NULL GROUP BY ALL) USING (sku)
WHERE price NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6
