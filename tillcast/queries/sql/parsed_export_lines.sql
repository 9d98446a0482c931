WITH split AS (
    SELECT file_path, line_no,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*)){9}') AS well_formed,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS f
    FROM transaction_csv
    WHERE line_no > 1
), checked AS (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN f[1] IS NOT NULL AND (NOT regexp_full_match(f[1], '[+-]?\d+') OR try_cast(f[1] AS bigint) IS NULL)
                  OR len([x FOR x IN f[6:8] IF NOT (regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                          AND (x IS NULL OR coalesce(isfinite(try_cast(x AS double)), false)))]) > 0
                THEN 'bad_number'
                WHEN f[2] IS NOT NULL AND NOT (regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}') AND f[2] >= '0001'
                                               AND try_cast(f[2] AS date) IS NOT NULL)
                THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM split
)
SELECT file_path, line_no, status, try_cast(f[1] AS bigint) AS transaction_id, try_cast(f[2] AS date) AS sale_date,
       f[3] AS store_id, f[4] AS sku, f[5] AS subgroup, try_cast(f[6] AS double) AS price,
       try_cast(f[7] AS double) AS quantity, try_cast(f[8] AS double) AS total_sales, f[9] AS store_subgroup_date_id
FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN f END AS f) FROM checked)
