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
    SELECT sku_id, sum(on_hand) AS opening, min(start_date) AS start_date, max(price) AS price,
           min(store_id) AS store_id, max(description) AS description
    FROM op WHERE sku_id IS NOT NULL GROUP BY sku_id
),
moves AS (
    SELECT sku_id, receiving_date AS d, quantity AS qty FROM pl WHERE receiving_date IS NOT NULL
    UNION ALL
    SELECT sku_id, sales_date, -quantity FROM sl WHERE sales_date IS NOT NULL
),
counted AS (
    SELECT m.sku_id, greatest(m.d, DATE '2016-01-01') AS d, sum(m.qty) AS q
    FROM moves m JOIN skus s ON m.sku_id = s.sku_id
    WHERE m.d >= s.start_date AND m.d <= DATE '2016-12-31'
    GROUP BY ALL
),
days AS (
    SELECT CAST(range AS DATE) AS d FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY)
),
bal AS (
    SELECT g.d AS stock_date, g.store_id, g.sku_id, g.description, g.price,
           g.opening + sum(coalesce(c.q, 0)) OVER (PARTITION BY g.sku_id ORDER BY g.d
                                                   ROWS UNBOUNDED PRECEDING) AS balance
    FROM (SELECT s.*, days.d FROM skus s, days) g
    LEFT JOIN counted c ON g.sku_id = c.sku_id AND g.d = c.d
),
snap AS (
    SELECT stock_date, store_id, sku_id, description, balance,
           CAST(greatest(0, balance) AS BIGINT) AS stock_qty,
           CAST(greatest(0, balance) * price AS DECIMAL(18,2)) AS stock_value
    FROM bal
)
SELECT g.d AS stock_date, g.sku_id, CAST(sum(coalesce(u.units, 0)) AS BIGINT) AS units_7d,
       sum(coalesce(u.units, 0)) / 7 AS avg_daily_sales, stddev_samp(coalesce(u.units, 0)) AS sigma
FROM (SELECT s.sku_id, CAST(r.range AS DATE) AS d, CAST(r.range AS DATE) - CAST(k.k AS INTEGER) AS src
      FROM skus s, range(DATE '2016-12-01', DATE '2017-01-01', INTERVAL 1 DAY) r, range(0, 7) k(k)) g
LEFT JOIN (SELECT sku_id, sales_date, sum(quantity) AS units FROM sl GROUP BY ALL) u
  ON u.sku_id = g.sku_id AND u.sales_date = g.src
GROUP BY g.d, g.sku_id
