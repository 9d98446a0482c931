SELECT city, state, count(loyalty_number) AS loyalty_count, count(*) - count(loyalty_number) AS non_loyalty_count
FROM customer_data
GROUP BY ALL
