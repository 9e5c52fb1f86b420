WITH
sl AS (
    SELECT replace(inventory_id, '"', '') AS sku_id, CAST(store AS INTEGER) AS store_id,
           replace(brand, '"', '') AS brand_id, replace(description, '"', '') AS description, replace(size, '"', '') AS size,
           TRY_CAST(replace(sales_quantity, '"', '') AS INTEGER) AS quantity,
           TRY_CAST(replace(sales_dollars, '"', '') AS DECIMAL(10,2)) AS amount,
           TRY_CAST(replace(sales_price, '"', '') AS DECIMAL(10,2)) AS price,
           TRY_CAST(replace(sales_date, '"', '') AS DATE) AS sales_date,
           CAST(vendor_no AS INTEGER) AS vendor_id, replace(vendor_name, '"', '') AS vendor_name, loaded_at
    FROM sales_log
),
pl AS (
    SELECT replace(inventory_id, '"', '') AS sku_id, CAST(store AS INTEGER) AS store_id,
           replace(brand, '"', '') AS brand_id, CAST(vendor_number AS INTEGER) AS vendor_id,
           replace(vendor_name, '"', '') AS vendor_name, po_number,
           CASE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(po_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(po_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(po_date, '"', '') AS INTEGER) END AS order_date,
           CASE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(receiving_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(receiving_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(receiving_date, '"', '') AS INTEGER) END AS receiving_date,
           TRY_CAST(replace(quantity, '"', '') AS INTEGER) AS quantity,
           TRY_CAST(replace(dollars, '"', '') AS DECIMAL(10,2)) AS amount, loaded_at
    FROM purchase_lines
)
SELECT table_name,
       CASE WHEN lag < 0 THEN 'under 0' WHEN lag <= 3 THEN '0-3' WHEN lag <= 9 THEN '4-9'
            WHEN lag <= 30 THEN '10-30' WHEN lag <= 90 THEN '31-90' ELSE 'over 90' END AS bucket,
       count(*) AS lines, CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT 'sales_log' AS table_name, datediff('day', sales_date, CAST(loaded_at AS DATE)) AS lag FROM sl
      UNION ALL
      SELECT 'purchase_lines', datediff('day', receiving_date, CAST(loaded_at AS DATE)) FROM pl)
WHERE lag IS NOT NULL GROUP BY ALL
