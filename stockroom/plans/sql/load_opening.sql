SELECT replace(inventory_id, '"', '') AS sku_id, CAST(store AS INTEGER) AS store_id, replace(city, '"', '') AS city,
       replace(brand, '"', '') AS brand_id, replace(description, '"', '') AS description, replace(size, '"', '') AS size,
       CAST(replace(on_hand, '"', '') AS INTEGER) AS on_hand, CAST(replace(price, '"', '') AS DECIMAL(10,2)) AS price,
       CAST(replace(start_date, '"', '') AS DATE) AS start_date
FROM opening_stock
WHERE (on_hand IS NULL OR regexp_full_match(replace(on_hand, '"', ''), '[+-]?[0-9]+')) AND (price IS NULL OR regexp_full_match(replace(price, '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (start_date IS NULL OR (regexp_full_match(replace(start_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(replace(start_date, '"', ''), '%Y-%m-%d') IS NOT NULL))
