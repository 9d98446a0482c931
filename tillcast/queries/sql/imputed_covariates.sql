-- uses: split_requests, sale_lines, calendar_profile
WITH estimated AS (
    SELECT request_no, r.subgroup, sale_date,
           coalesce(c.quantity, s.quantity) AS quantity, coalesce(c.price, s.price) AS price,
           coalesce(c.base_price, s.base_price) AS base_price, coalesce(c.costos, s.costos) AS costos
    FROM split_requests r
    LEFT JOIN calendar_profile c ON c.subgroup = r.subgroup AND c.weekday = isodow(sale_date) AND c.day = day(sale_date)
    LEFT JOIN (SELECT subgroup, avg(COLUMNS(['quantity', 'price', 'base_price', 'costos']))
               FROM sale_lines GROUP BY subgroup) s ON s.subgroup = r.subgroup
)
SELECT *, price / nullif(base_price, 0) AS avg_price_ratio, price / nullif(costos, 0) AS avg_profit_ratio
FROM (SELECT * REPLACE (if(quantity < 0, 0, quantity) AS quantity, if(price < 0, 0, price) AS price,
                        if(base_price < 0, 0, base_price) AS base_price, if(costos < 0, 0, costos) AS costos)
      FROM estimated)
