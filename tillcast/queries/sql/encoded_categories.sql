-- uses: expanded_requests, category_levels
SELECT request_no, subgroup,
       [(known IS NOT DISTINCT FROM store_type)::int FOR known IN store_types] AS store_type_hot,
       [(known IS NOT DISTINCT FROM brand_house)::int FOR known IN chains] AS brand_house_hot,
       [(known IS NOT DISTINCT FROM store_cluster)::int FOR known IN clusters] AS store_cluster_hot,
       list_position(['Primavera', 'Verano', 'Otoño', 'Invierno'], estacion)::int - 1 AS season_code
FROM expanded_requests
JOIN category_levels USING (subgroup)
WHERE sale_date IS NOT NULL
