SELECT replace(inventory_id, '"', '') AS sku_id, CAST(store AS INTEGER) AS store_id, replace(brand, '"', '') AS brand_id,
       replace(description, '"', '') AS description, replace(size, '"', '') AS size,
       CAST(replace(sales_quantity, '"', '') AS INTEGER) AS quantity, CAST(replace(sales_dollars, '"', '') AS DECIMAL(10,2)) AS amount,
       CAST(replace(sales_price, '"', '') AS DECIMAL(10,2)) AS price, CAST(replace(sales_date, '"', '') AS DATE) AS sales_date,
       CAST(replace(volume, '"', '') AS DECIMAL(10,2)) AS volume_ml, replace(classification, '"', '') AS classification,
       CAST(replace(excise_tax, '"', '') AS DECIMAL(10,2)) AS excise_tax, CAST(vendor_no AS INTEGER) AS vendor_id,
       replace(vendor_name, '"', '') AS vendor_name, loaded_at
FROM sales_log
WHERE (sales_quantity IS NULL OR regexp_full_match(replace(sales_quantity, '"', ''), '[+-]?[0-9]+')) AND (sales_dollars IS NULL OR regexp_full_match(replace(sales_dollars, '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (sales_price IS NULL OR regexp_full_match(replace(sales_price, '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
  AND (sales_date IS NULL OR (regexp_full_match(replace(sales_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(replace(sales_date, '"', ''), '%Y-%m-%d') IS NOT NULL)) AND (volume IS NULL OR regexp_full_match(replace(volume, '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (excise_tax IS NULL OR regexp_full_match(replace(excise_tax, '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
