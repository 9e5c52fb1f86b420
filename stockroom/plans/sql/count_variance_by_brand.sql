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
recon AS (
    SELECT b.sku_id, b.stock_qty AS book_qty, c.counted_qty, c.counted_qty - b.stock_qty AS difference
    FROM (SELECT sku_id, stock_qty FROM snap WHERE stock_date = DATE '2016-12-31') b
    JOIN (SELECT replace(inventory_id, '"', '') AS sku_id, sum(TRY_CAST(replace(on_hand, '"', '') AS BIGINT)) AS counted_qty
          FROM closing_stock WHERE inventory_id IS NOT NULL GROUP BY 1) c USING (sku_id)
)
SELECT sb.brand_id, count(*) AS skus, CAST(sum(book_qty) AS BIGINT) AS book_qty,
       CAST(sum(counted_qty) AS BIGINT) AS counted_qty, CAST(sum(difference) AS BIGINT) AS difference,
       count(*) FILTER (WHERE difference < 0) AS short_skus,
       CAST(sum(difference * p.list_price) AS DECIMAL(28,2)) AS difference_value
FROM recon r LEFT JOIN (SELECT sku_id, max(brand_id) AS brand_id FROM bridge GROUP BY sku_id) sb USING (sku_id)
LEFT JOIN product p ON p.brand_id = sb.brand_id
GROUP BY sb.brand_id
