-- uses: store_dimension, dated_transactions, split_requests
SELECT store_id, opendate, closedate,
       count(*) FILTER (is_sale AND sale_date < opendate) AS lines_before,
       count(*) FILTER (is_sale AND sale_date > closedate) AS lines_after,
       coalesce(sum(total_sales), 0) AS outside_sales,
       count(*) FILTER (NOT is_sale) AS outside_requests
FROM (SELECT store_id, sale_date, total_sales, true AS is_sale FROM dated_transactions
      UNION ALL SELECT store_id, sale_date, NULL, false FROM split_requests)
JOIN store_dimension USING (store_id)
WHERE sale_date < opendate OR sale_date > closedate
GROUP BY ALL
