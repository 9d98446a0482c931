-- Each sale line with its product, once per price group and at least once.
-- uses: dated_transactions
SELECT t.*, m.product_name, m.category, m.product_group, m.brand, m.base_price, m.costos,
       g.price_group_id, g.price_group_name, g.group_type
FROM dated_transactions t
LEFT JOIN product_master m ON m.sku = t.sku AND m.subgroup = t.subgroup
LEFT JOIN product_groups g ON g.sku = m.sku
