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
per_month AS (
    SELECT brand_id, month(sales_date) AS month, sum(quantity) AS units
    FROM sl WHERE brand_id IS NOT NULL AND sales_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
    GROUP BY 1, 2
),
totals AS (SELECT brand_id, sum(units) AS year_units FROM per_month GROUP BY 1),
grid AS (SELECT t.brand_id, t.year_units, m.month FROM totals t, (SELECT range AS month FROM range(1, 13)) m)
SELECT g.brand_id, CAST(g.month AS INTEGER) AS month, CAST(coalesce(p.units, 0) AS BIGINT) AS units,
       CASE WHEN g.year_units > 0 THEN CAST(coalesce(p.units, 0) AS DOUBLE) / (CAST(g.year_units AS DOUBLE) / 12) END AS seasonal_index
FROM grid g LEFT JOIN per_month p ON p.brand_id = g.brand_id AND p.month = g.month
