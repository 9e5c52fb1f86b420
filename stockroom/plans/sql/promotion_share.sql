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
listed AS (
    SELECT replace(brand, '"', '') AS brand_id, max(TRY_CAST(replace(price, '"', '') AS DECIMAL(10,2))) AS list_price
    FROM price_list WHERE brand IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT s.brand_id, s.price, s.quantity, s.amount, l.list_price, s.price < l.list_price AS promo
    FROM sl s LEFT JOIN listed l ON s.brand_id = l.brand_id
    WHERE s.brand_id IS NOT NULL AND s.sales_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
),
per_brand AS (
    SELECT brand_id, max(list_price) AS list_price, count(*) AS lines,
           count(*) FILTER (WHERE promo) AS promo_lines,
           CAST(sum(quantity) AS BIGINT) AS units,
           CAST(coalesce(sum(quantity) FILTER (WHERE promo), 0) AS BIGINT) AS promo_units,
           CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
           CAST(coalesce(sum(amount) FILTER (WHERE promo), 0) AS DECIMAL(20,2)) AS promo_revenue,
           sum(list_price * quantity) FILTER (WHERE promo) AS promo_list_value
    FROM lines GROUP BY brand_id
)
SELECT brand_id, list_price, lines, promo_lines, units, promo_units, revenue, promo_revenue,
       CAST(coalesce(promo_list_value - promo_revenue, 0) AS DECIMAL(22,2)) AS promo_discount,
       CASE WHEN units <> 0 THEN CAST(promo_units AS DOUBLE) / units END AS promo_unit_share,
       CASE WHEN promo_list_value <> 0 THEN CAST(promo_list_value - promo_revenue AS DOUBLE) / CAST(promo_list_value AS DOUBLE) END AS discount_depth
FROM per_brand
