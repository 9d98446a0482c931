-- uses: loyalty_counts, typed_dates
SELECT s.store_id, s.store_name, s.brand AS brand_house, s.city, s.state, s.zip, s.store_type, s.region,
       c.store_cluster, opened.meant AS opendate, closed.meant AS closedate, l.loyalty_count, l.non_loyalty_count
FROM stores s
LEFT JOIN stores_clusters c ON c.store_id = s.store_id
LEFT JOIN typed_dates opened ON opened.typed = s.opendate
LEFT JOIN typed_dates closed ON closed.typed = s.closedate
LEFT JOIN loyalty_counts l ON l.city = s.city AND l.state = s.state
