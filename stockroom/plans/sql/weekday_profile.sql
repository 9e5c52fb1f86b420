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
)
SELECT store_id, weekday, day_name, lines, units, revenue,
       CASE WHEN sum(units) OVER (PARTITION BY store_id) <> 0
            THEN CAST(units AS DOUBLE) / sum(units) OVER (PARTITION BY store_id) END AS unit_share
FROM (
    SELECT store_id, isodow(sales_date) AS weekday, max(dayname(sales_date)) AS day_name,
           count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
    FROM sl WHERE sales_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
    GROUP BY store_id, isodow(sales_date)
)
