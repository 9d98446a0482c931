-- Transactions whose sale_date is a date, or null unless it is a real day written YYYY-MM-DD.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') AND sale_date >= '0001'
         THEN try_cast(sale_date AS date) END AS sale_date)
FROM transactions
