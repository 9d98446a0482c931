-- uses: screened_panel
SELECT subgroup, count(*) AS rows_before, count(*) FILTER (verdict = 'outlier') AS rows_removed,
       count(*) FILTER (verdict = 'incomplete') AS rows_incomplete, count(*) FILTER (verdict = 'kept') AS training_rows,
       100 * rows_removed / rows_before AS removed_pct
FROM screened_panel
GROUP BY subgroup
