-- uses: wide_table, store_dimension, calendar_days
WITH ids AS (
    SELECT store_subgroup_date_id AS id, pieces[1] AS store_id, pieces[2] AS subgroup,
           CASE WHEN regexp_full_match(pieces[3], '\d{4}-\d{2}-\d{2}') AND pieces[3] >= '0001'
                THEN try_cast(pieces[3] AS date) END AS sale_date
    FROM (SELECT DISTINCT store_subgroup_date_id, string_split(store_subgroup_date_id, '_') AS pieces FROM transactions)
), expanded AS (
    SELECT i.*, s.* EXCLUDE (store_id, store_name, zip), c.* EXCLUDE (sale_date),
           floor((i.sale_date - opendate) / 365)::int AS years_since_open
    FROM ids i
    LEFT JOIN store_dimension s ON s.store_id = i.store_id
    JOIN calendar_days c ON c.sale_date IS NOT DISTINCT FROM i.sale_date
), asked AS (
    FROM (SELECT COLUMNS(*)::varchar FROM expanded)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
), sold AS (
    FROM (SELECT COLUMNS(*)::varchar FROM wide_table)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (store_subgroup_date_id))))
)
SELECT sold.feature, count(*) AS compared,
       count(*) FILTER (sold.value IS DISTINCT FROM asked.value AND NOT coalesce(
           regexp_matches(sold.feature, '_(sin|cos)$')
           AND abs(try_cast(sold.value AS double) - try_cast(asked.value AS double)) <= 1e-9, false)) AS mismatches
FROM sold
JOIN asked ON asked.feature = sold.feature AND asked.id IS NOT DISTINCT FROM sold.store_subgroup_date_id
GROUP BY ALL
