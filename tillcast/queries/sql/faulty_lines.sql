SELECT *
FROM (
    SELECT transaction_id, sale_date, store_id, sku, subgroup,
           NOT coalesce(regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') AND sale_date >= '0001'
                        AND try_cast(sale_date AS date) IS NOT NULL, false) AS bad_date,
           price IS NULL OR quantity IS NULL OR total_sales IS NULL AS missing_amount,
           NOT EXISTS (FROM stores s WHERE s.store_id = t.store_id) AS unknown_store,
           NOT EXISTS (FROM product_master m WHERE m.sku = t.sku AND m.subgroup = t.subgroup) AS unknown_product,
           coalesce(store_subgroup_date_id != store_id || '_' || subgroup || '_' || sale_date, true) AS id_mismatch,
           count(*) OVER (PARTITION BY transaction_id) > 1 AS repeated_id
    FROM transactions t)
WHERE bad_date OR missing_amount OR unknown_store OR unknown_product OR id_mismatch OR repeated_id
