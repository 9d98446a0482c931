-- Training panel rows with the verdict that decides whether a model learns from them.
-- A row is complete if all its 28 columns have a value.
-- uses: training_panel, store_quartiles
SELECT p.* EXCLUDE (complete),
       CASE WHEN NOT coalesce(total_sales BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6, false) THEN 'outlier'
            WHEN complete THEN 'kept' ELSE 'incomplete' END AS verdict
FROM (SELECT *, list_count([UNPACK(COLUMNS(*)::varchar)]) = 28 AS complete FROM training_panel) p
LEFT JOIN store_quartiles USING (subgroup, store_id)
WHERE p.subgroup IS NOT NULL
