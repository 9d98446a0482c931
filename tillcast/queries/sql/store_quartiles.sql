-- uses: training_panel
SELECT *, q1 - 3.5 * (q3 - q1) AS lower_fence, q3 + 3.5 * (q3 - q1) AS upper_fence
FROM (SELECT subgroup, store_id, count(*) AS row_count,
             list_sort(list(total_sales))[floor((count(*) - 1) * 0.25 + 0.5)::bigint + 1] AS q1,
             list_sort(list(total_sales))[floor((count(*) - 1) * 0.75 + 0.5)::bigint + 1] AS q3
      FROM training_panel WHERE subgroup IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
