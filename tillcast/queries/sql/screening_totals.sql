-- uses: screened_panel
SELECT count(*) AS rows_before, count(*) FILTER (verdict = 'outlier') AS rows_removed,
       count(*) FILTER (verdict = 'incomplete') AS rows_incomplete, count(*) FILTER (verdict = 'kept') AS training_rows
FROM screened_panel
