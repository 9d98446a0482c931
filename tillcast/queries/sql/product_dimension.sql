SELECT m.sku, m.product_name, category, product_group, subgroup, brand, base_price, costos,
       price_group_id, price_group_name, group_type
FROM product_master m
FULL JOIN product_groups g ON g.sku = m.sku
