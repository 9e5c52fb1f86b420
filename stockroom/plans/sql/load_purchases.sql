SELECT replace(inventory_id, '"', '') AS sku_id, CAST(store AS INTEGER) AS store_id, replace(brand, '"', '') AS brand_id,
       replace(description, '"', '') AS description, replace(size, '"', '') AS size, CAST(vendor_number AS INTEGER) AS vendor_id,
       replace(vendor_name, '"', '') AS vendor_name, po_number,
       CASE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(po_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(po_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(po_date, '"', '') AS INTEGER) END AS order_date, CASE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(receiving_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(receiving_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(receiving_date, '"', '') AS INTEGER) END AS receiving_date,
       CASE WHEN regexp_full_match(replace(invoice_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(invoice_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(invoice_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(invoice_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(invoice_date, '"', '') AS INTEGER) END AS invoice_date, CASE WHEN regexp_full_match(replace(pay_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(pay_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(pay_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(pay_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(pay_date, '"', '') AS INTEGER) END AS pay_date,
       CAST(replace(purchase_price, '"', '') AS DECIMAL(10,2)) AS purchase_price,
       CAST(replace(quantity, '"', '') AS INTEGER) AS quantity, CAST(replace(dollars, '"', '') AS DECIMAL(10,2)) AS amount,
       replace(classification, '"', '') AS classification, loaded_at
FROM purchase_lines
WHERE (quantity IS NULL OR regexp_full_match(replace(quantity, '"', ''), '[+-]?[0-9]+')) AND (purchase_price IS NULL OR regexp_full_match(replace(purchase_price, '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (dollars IS NULL OR regexp_full_match(replace(dollars, '"', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
