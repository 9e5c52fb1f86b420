WITH
op AS (
    SELECT replace(inventory_id, '"', '') AS sku_id, CAST(store AS INTEGER) AS store_id,
           replace(city, '"', '') AS city, replace(brand, '"', '') AS brand_id, replace(description, '"', '') AS description,
           replace(size, '"', '') AS size, TRY_CAST(replace(on_hand, '"', '') AS INTEGER) AS on_hand,
           TRY_CAST(replace(price, '"', '') AS DECIMAL(10,2)) AS price,
           TRY_CAST(replace(start_date, '"', '') AS DATE) AS start_date
    FROM opening_stock
)
SELECT o.brand_id, max(l.list_price) AS list_price, count(DISTINCT o.sku_id) AS skus,
       min(o.price) AS min_shelf_price, max(o.price) AS max_shelf_price,
       count(DISTINCT CASE WHEN l.list_price IS NOT NULL AND o.price <> l.list_price THEN o.sku_id END) AS skus_off_list
FROM op o LEFT JOIN (SELECT replace(brand, '"', '') AS brand_id,
                            max(TRY_CAST(replace(price, '"', '') AS DECIMAL(10,2))) AS list_price
                     FROM price_list GROUP BY 1) l USING (brand_id)
WHERE o.brand_id IS NOT NULL GROUP BY o.brand_id
