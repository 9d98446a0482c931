-- uses: dated_transactions
SELECT transaction_id, sale_date, store_id, sku, subgroup, price, quantity, total_sales
FROM dated_transactions
