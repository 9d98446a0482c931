-- uses: screened_panel
SELECT subgroup, list_sort(list(DISTINCT store_type)) AS store_types, list_sort(list(DISTINCT brand_house)) AS chains,
       list_sort(list(DISTINCT store_cluster)) AS clusters
FROM screened_panel
WHERE verdict = 'kept'
GROUP BY ALL
