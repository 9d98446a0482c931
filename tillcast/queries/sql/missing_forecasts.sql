-- uses: split_requests, screened_panel
SELECT request_no, store_subgroup_date_id, subgroup, if(sale_date IS NULL, 'bad_id', 'no_history') AS reason
FROM split_requests
WHERE subgroup IS DISTINCT FROM 'Basketball'
  AND (sale_date IS NULL OR subgroup NOT IN (SELECT subgroup FROM screened_panel WHERE verdict = 'kept'))
