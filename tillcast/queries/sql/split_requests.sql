-- Forecast requests with the store, subgroup and date that their id spells.
SELECT request_no, store_subgroup_date_id, pieces[1] AS store_id, pieces[2] AS subgroup,
       CASE WHEN regexp_full_match(pieces[3], '\d{4}-\d{2}-\d{2}') AND pieces[3] >= '0001'
            THEN try_cast(pieces[3] AS date) END AS sale_date
FROM (SELECT *, string_split(store_subgroup_date_id, '_') AS pieces FROM forecast_requests)
