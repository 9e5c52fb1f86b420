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
sku_brand AS (SELECT sku_id, max(brand_id) AS brand_id FROM bridge GROUP BY sku_id),
rev AS (
    SELECT b.brand_id, CAST(sum(s.amount) AS DECIMAL(22,2)) AS total_sales
    FROM sl s JOIN sku_brand b ON s.sku_id = b.sku_id GROUP BY b.brand_id
),
ranked AS (
    SELECT brand_id, total_sales,
           sum(total_sales) OVER (ORDER BY total_sales DESC, brand_id ROWS UNBOUNDED PRECEDING) AS running,
           sum(total_sales) OVER () AS total
    FROM rev
),
abc AS (
    SELECT brand_id, total_sales,
           CASE WHEN total = 0 THEN NULL ELSE CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
           CASE WHEN total = 0 THEN 'C' WHEN running <= 0.70 * total THEN 'A'
                WHEN running <= 0.90 * total THEN 'B' ELSE 'C' END AS abc
    FROM ranked
),
obs AS (
    SELECT b.brand_id, sum(s.quantity) AS units
    FROM sl s JOIN sku_brand b ON s.sku_id = b.sku_id
    WHERE s.sales_date IS NOT NULL
    GROUP BY s.store_id, s.sku_id, year(s.sales_date), month(s.sales_date), b.brand_id
),
xyz_raw AS (
    SELECT brand_id, count(*) AS n, CAST(sum(units) AS BIGINT) AS total,
           stddev_samp(units) AS sd
    FROM obs GROUP BY brand_id
),
xyz AS (
    SELECT brand_id, n AS observations,
           CAST(trunc(total / n) AS BIGINT) AS avg_monthly_sales,
           CASE WHEN n = 1 THEN 0.0 ELSE sd END AS stddev_sales,
           CASE WHEN n = 1 THEN 0.0 WHEN trunc(total / n) = 0 THEN NULL ELSE sd / trunc(total / n) END AS cv
    FROM xyz_raw
),
xyz_c AS (
    SELECT *, CASE WHEN observations = 1 OR cv IS NULL THEN 'Z' WHEN cv <= 0.5 THEN 'X'
                   WHEN cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz
    FROM xyz
),
grades AS (
    SELECT a.brand_id, a.total_sales, a.abc, x.avg_monthly_sales, x.stddev_sales, x.cv, x.xyz,
           a.abc || x.xyz AS grade
    FROM abc a JOIN xyz_c x USING (brand_id)
)
SELECT brand_id, total_sales, cumulative_share, abc FROM abc
