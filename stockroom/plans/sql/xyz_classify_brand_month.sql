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
)
SELECT brand_id, n AS observations, CAST(trunc(total / n) AS BIGINT) AS avg_monthly_sales,
       CASE WHEN n = 1 THEN 0.0 ELSE sd END AS stddev_sales,
       CASE WHEN n = 1 THEN 0.0 WHEN trunc(total / n) = 0 THEN NULL ELSE sd / trunc(total / n) END AS cv,
       CASE WHEN n = 1 OR trunc(total / n) = 0 THEN 'Z' WHEN sd / trunc(total / n) <= 0.5 THEN 'X'
            WHEN sd / trunc(total / n) <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz
FROM (SELECT brand_id, count(*) AS n, sum(units) AS total, stddev_samp(units) AS sd
      FROM (SELECT brand_id, sum(quantity) AS units FROM sl
            WHERE brand_id IS NOT NULL AND sales_date IS NOT NULL
            GROUP BY brand_id, year(sales_date), month(sales_date))
      GROUP BY brand_id)
