-- uses: expanded_requests
SELECT subgroup, region, dense_rank() OVER (ORDER BY subgroup)::int AS subgroup_no,
       dense_rank() OVER (ORDER BY region)::int AS region_no,
       coalesce(request_count, 0) AS request_count, coalesce(line_count, 0) AS line_count
FROM (SELECT DISTINCT subgroup FROM expanded_requests WHERE subgroup IS NOT NULL)
CROSS JOIN (SELECT DISTINCT region FROM expanded_requests WHERE region IS NOT NULL)
LEFT JOIN (SELECT subgroup, region, count(*) AS request_count FROM expanded_requests GROUP BY ALL)
    USING (subgroup, region)
LEFT JOIN (SELECT subgroup, region, count(*) AS line_count FROM transactions JOIN stores USING (store_id) GROUP BY ALL)
    USING (subgroup, region)
