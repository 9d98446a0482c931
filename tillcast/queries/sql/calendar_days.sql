-- The calendar features of every date that a sale, its composite id or a request names, and of the null date.
-- uses: dated_transactions, split_requests
SELECT sale_date, day(sale_date)::int AS day, isodow(sale_date)::int AS weekday,
       month(sale_date)::int AS month, year(sale_date)::int AS year,
       (sale_date - DATE '2021-01-01')::int AS days_since_start,
       CASE WHEN strftime(sale_date, '%m-%d') NOT BETWEEN '03-20' AND '12-20' THEN 'Invierno'
            WHEN strftime(sale_date, '%m-%d') < '06-21' THEN 'Primavera'
            WHEN strftime(sale_date, '%m-%d') < '09-22' THEN 'Verano'
            ELSE 'Otoño' END AS estacion,
       sin(2 * pi() * day(sale_date) / 31) AS day_sin, cos(2 * pi() * day(sale_date) / 31) AS day_cos,
       sin(2 * pi() * isodow(sale_date) / 7) AS weekday_sin, cos(2 * pi() * isodow(sale_date) / 7) AS weekday_cos,
       sin(2 * pi() * month(sale_date) / 12) AS month_sin, cos(2 * pi() * month(sale_date) / 12) AS month_cos
FROM (SELECT sale_date FROM dated_transactions
      UNION SELECT try_cast(string_split(store_subgroup_date_id, '_')[3] AS date) FROM transactions
      UNION SELECT sale_date FROM split_requests
      UNION SELECT NULL)
