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
t_op AS (SELECT DISTINCT sku_id, store_id, brand_id FROM op WHERE sku_id IS NOT NULL),
t_sl AS (SELECT DISTINCT sku_id, store_id, brand_id FROM sl WHERE sku_id IS NOT NULL),
t_pl AS (SELECT DISTINCT sku_id, store_id, brand_id FROM pl WHERE sku_id IS NOT NULL),
bridge AS (
    SELECT *, 'opening' AS source FROM t_op
    UNION ALL
    SELECT *, 'sales' FROM t_sl WHERE sku_id NOT IN (SELECT sku_id FROM t_op)
    UNION ALL
    SELECT *, 'purchases' FROM t_pl
    WHERE sku_id NOT IN (SELECT sku_id FROM t_op) AND sku_id NOT IN (SELECT sku_id FROM t_sl)
),
first_op AS (
    SELECT brand_id, description, size, price AS list_price,
           row_number() OVER (PARTITION BY brand_id ORDER BY store_id NULLS LAST,
                              sku_id NULLS LAST, description NULLS LAST, size NULLS LAST,
                              price NULLS LAST) AS rn
    FROM op WHERE brand_id IS NOT NULL
),
est AS (
    SELECT brand_id, max(description) AS description, max(size) AS size, max(price) AS est_price
    FROM sl WHERE brand_id IS NOT NULL GROUP BY brand_id
),
last_rcv AS (
    SELECT brand_id, max(receiving_date) AS last_received
    FROM pl WHERE brand_id IS NOT NULL AND receiving_date IS NOT NULL GROUP BY brand_id
),
cur_vendor AS (
    SELECT l.brand_id, l.last_received, min(p.vendor_id) AS vendor_id
    FROM last_rcv l JOIN pl p ON p.brand_id = l.brand_id AND p.receiving_date = l.last_received
    GROUP BY ALL
),
product AS (
    SELECT u.*, v.vendor_id FROM (
        SELECT brand_id, description, size, list_price, 'opening' AS source FROM first_op WHERE rn = 1
        UNION ALL
        SELECT brand_id, description, size, est_price, 'sales' FROM est
        WHERE brand_id NOT IN (SELECT brand_id FROM op WHERE brand_id IS NOT NULL)
    ) u LEFT JOIN cur_vendor v USING (brand_id)
),
vendors AS (
    SELECT DISTINCT vendor_id, vendor_name FROM (
        SELECT vendor_id, vendor_name FROM pl UNION ALL SELECT vendor_id, vendor_name FROM sl)
),
vendor_name AS (SELECT vendor_id, min(vendor_name) AS vendor_name FROM vendors GROUP BY vendor_id)
SELECT 'sales_brand_in_product' AS check_name,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT brand_id AS k FROM sl) f WHERE k IS NOT NULL AND k IN (SELECT k FROM (SELECT brand_id AS k FROM product) d WHERE k IS NOT NULL))) AS matched_keys,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT brand_id AS k FROM sl) f WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM (SELECT brand_id AS k FROM product) d WHERE k IS NOT NULL))) AS orphan_keys,
       (SELECT count(*) FROM (SELECT k FROM (SELECT brand_id AS k FROM product) d WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicate_dim_keys
UNION ALL
SELECT 'purchase_brand_in_product' AS check_name,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT brand_id AS k FROM pl) f WHERE k IS NOT NULL AND k IN (SELECT k FROM (SELECT brand_id AS k FROM product) d WHERE k IS NOT NULL))) AS matched_keys,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT brand_id AS k FROM pl) f WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM (SELECT brand_id AS k FROM product) d WHERE k IS NOT NULL))) AS orphan_keys,
       (SELECT count(*) FROM (SELECT k FROM (SELECT brand_id AS k FROM product) d WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicate_dim_keys
UNION ALL
SELECT 'sales_sku_in_opening' AS check_name,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT sku_id AS k FROM sl) f WHERE k IS NOT NULL AND k IN (SELECT k FROM (SELECT sku_id AS k FROM op) d WHERE k IS NOT NULL))) AS matched_keys,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT sku_id AS k FROM sl) f WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM (SELECT sku_id AS k FROM op) d WHERE k IS NOT NULL))) AS orphan_keys,
       (SELECT count(*) FROM (SELECT k FROM (SELECT sku_id AS k FROM op) d WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicate_dim_keys
UNION ALL
SELECT 'purchase_sku_in_bridge' AS check_name,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT sku_id AS k FROM pl) f WHERE k IS NOT NULL AND k IN (SELECT k FROM (SELECT sku_id AS k FROM bridge) d WHERE k IS NOT NULL))) AS matched_keys,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT sku_id AS k FROM pl) f WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM (SELECT sku_id AS k FROM bridge) d WHERE k IS NOT NULL))) AS orphan_keys,
       (SELECT count(*) FROM (SELECT k FROM (SELECT sku_id AS k FROM bridge) d WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicate_dim_keys
UNION ALL
SELECT 'product_vendor_in_vendor' AS check_name,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT vendor_id AS k FROM product) f WHERE k IS NOT NULL AND k IN (SELECT k FROM (SELECT vendor_id AS k FROM vendors) d WHERE k IS NOT NULL))) AS matched_keys,
       (SELECT count(*) FROM (SELECT DISTINCT k FROM (SELECT vendor_id AS k FROM product) f WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM (SELECT vendor_id AS k FROM vendors) d WHERE k IS NOT NULL))) AS orphan_keys,
       (SELECT count(*) FROM (SELECT k FROM (SELECT vendor_id AS k FROM vendors) d WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS duplicate_dim_keys
