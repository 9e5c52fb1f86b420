WITH
op AS (
    SELECT replace(inventory_id, '"', '') AS sku_id, CAST(store AS INTEGER) AS store_id,
           replace(city, '"', '') AS city, replace(brand, '"', '') AS brand_id, replace(description, '"', '') AS description,
           replace(size, '"', '') AS size, TRY_CAST(replace(on_hand, '"', '') AS INTEGER) AS on_hand,
           TRY_CAST(replace(price, '"', '') AS DECIMAL(10,2)) AS price,
           TRY_CAST(replace(start_date, '"', '') AS DATE) AS start_date
    FROM opening_stock
),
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
),
skus AS (
    SELECT sku_id, CAST(sum(on_hand) AS BIGINT) AS opening_qty, min(start_date) AS start_date,
           max(brand_id) AS brand_id
    FROM op WHERE sku_id IS NOT NULL GROUP BY sku_id
),
received AS (
    SELECT k.sku_id, sum(p.quantity) AS units FROM skus k JOIN pl p ON p.sku_id = k.sku_id
    WHERE p.receiving_date >= k.start_date AND p.receiving_date <= DATE '2016-12-31' GROUP BY k.sku_id
),
sold AS (
    SELECT k.sku_id, sum(s.quantity) AS units FROM skus k JOIN sl s ON s.sku_id = k.sku_id
    WHERE s.sales_date >= k.start_date AND s.sales_date <= DATE '2016-12-31' GROUP BY k.sku_id
),
per_sku AS (
    SELECT k.brand_id, k.opening_qty, coalesce(r.units, 0) AS received, coalesce(s.units, 0) AS sold
    FROM skus k LEFT JOIN received r ON r.sku_id = k.sku_id LEFT JOIN sold s ON s.sku_id = k.sku_id
)
SELECT brand_id, count(*) AS skus, CAST(sum(opening_qty) AS BIGINT) AS opening_units,
       CAST(sum(received) AS BIGINT) AS received_units, CAST(sum(sold) AS BIGINT) AS sold_units,
       CASE WHEN sum(opening_qty) + sum(received) <> 0
            THEN CAST(sum(sold) AS DOUBLE) / CAST(sum(opening_qty) + sum(received) AS DOUBLE) END AS sell_through
FROM per_sku GROUP BY brand_id
