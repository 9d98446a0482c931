-- The date that each hand-typed opening or closing date stands for.
SELECT typed,
       CASE WHEN cleaned LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(cleaned, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(cleaned, '%Y-%m-%d')
            WHEN regexp_full_match(cleaned, '\d{1,2}-\d{1,2}-\d{4}')
            THEN coalesce(try_strptime(cleaned, '%d-%m-%Y'), try_strptime(cleaned, '%m-%d-%Y')) END::date AS meant
FROM (SELECT typed, replace(regexp_replace(typed, ' 00:00:00$', ''), '/', '-') AS cleaned
      FROM (SELECT opendate AS typed FROM stores UNION SELECT closedate FROM stores))
