-- uses: split_requests, sale_lines
SELECT request_no, r.subgroup, sale_date, coalesce(w.price, s.price) AS price,
       CASE WHEN w.price IS NOT NULL THEN 'weekday' WHEN s.price IS NOT NULL THEN 'subgroup' ELSE 'none' END AS basis
FROM split_requests r
LEFT JOIN (SELECT subgroup, isodow(sale_date) AS weekday, avg(price) AS price FROM sale_lines GROUP BY ALL) w
    ON w.subgroup = r.subgroup AND w.weekday = isodow(sale_date)
LEFT JOIN (SELECT subgroup, avg(price) AS price FROM sale_lines GROUP BY ALL) s ON s.subgroup = r.subgroup
