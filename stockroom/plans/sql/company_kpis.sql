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
),
lead_l AS (
    SELECT brand_id, vendor_id, datediff('day', order_date, receiving_date) AS lead
    FROM pl WHERE order_date IS NOT NULL AND receiving_date IS NOT NULL
),
lead_b AS (
    SELECT brand_id, CAST(trunc(sum(lead) / count(*)) AS INTEGER) AS avg_lead_days,
           CAST(min(lead) AS INTEGER) AS min_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days,
           count(*) AS lines
    FROM lead_l WHERE brand_id IS NOT NULL GROUP BY brand_id
),
lead_time AS (
    SELECT brand_id, avg_lead_days, min_lead_days, max_lead_days, lines AS order_count
    FROM lead_b WHERE avg_lead_days <= 180
    UNION ALL
    SELECT brand_id, 7, NULL, NULL, NULL FROM grades
    WHERE brand_id NOT IN (SELECT brand_id FROM lead_b WHERE avg_lead_days <= 180)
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
stock_day AS (
    SELECT sku_id, store_id, stock_qty, stock_value FROM snap WHERE stock_date = DATE '2016-12-31'
),
dem_days AS (
    SELECT CAST(range AS DATE) AS d
    FROM range(DATE '2016-12-31' - INTERVAL 6 DAY, DATE '2016-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY)
),
daily_units AS (
    SELECT k.sku_id, dd.d, coalesce(sum(s.quantity), 0) AS units
    FROM skus k CROSS JOIN dem_days dd
    LEFT JOIN sl s ON s.sku_id = k.sku_id AND s.sales_date = dd.d
    GROUP BY k.sku_id, dd.d
),
demand AS (
    SELECT sku_id, sum(units) AS units, stddev_samp(units) AS sigma FROM daily_units GROUP BY sku_id
),
sku_b AS (SELECT sku_id, max(brand_id) AS brand_id FROM bridge GROUP BY sku_id),
pos0 AS (
    SELECT d.store_id, d.sku_id, b.brand_id, d.stock_qty, d.stock_value,
           CAST(m.units AS DOUBLE) / 7 AS avg_daily_sales, m.units, m.sigma,
           CAST(greatest(0, coalesce(lt.avg_lead_days, 7)) AS INTEGER) AS lead_days,
           p.list_price
    FROM stock_day d LEFT JOIN sku_b b USING (sku_id) LEFT JOIN demand m USING (sku_id)
    LEFT JOIN lead_time lt ON lt.brand_id = b.brand_id
    LEFT JOIN product p ON p.brand_id = b.brand_id
),
pos1 AS (
    SELECT *, CASE WHEN avg_daily_sales > 0 THEN stock_qty / avg_daily_sales END AS days_of_cover,
           CAST(ceil(1.65 * sigma * sqrt(lead_days)) AS BIGINT) AS safety_stock
    FROM pos0
),
pos2 AS (
    SELECT *, CAST(ceil(CAST(units * lead_days AS DOUBLE) / 7) AS BIGINT) + safety_stock AS reorder_point
    FROM pos1
),
position AS (
    SELECT store_id, sku_id, brand_id, stock_qty, stock_value, avg_daily_sales, sigma, lead_days,
           days_of_cover, safety_stock, reorder_point,
           CAST(greatest(0, reorder_point - stock_qty) AS BIGINT) AS suggested_qty,
           CAST(greatest(0, reorder_point - stock_qty) * list_price AS DECIMAL(20,2)) AS suggested_amount,
           CASE WHEN stock_qty = 0 OR stock_qty < reorder_point THEN 'stockout_risk'
                WHEN avg_daily_sales <= 0 OR days_of_cover > 90 THEN 'slow_moving'
                WHEN days_of_cover > 30 THEN 'excess' ELSE 'healthy' END AS status
    FROM pos2
)
SELECT DATE '2016-12-31' AS as_of, CAST(sum(stock_value) AS DECIMAL(28,2)) AS total_value,
       count(DISTINCT CASE WHEN suggested_qty > 0 THEN brand_id END) AS brands_to_reorder,
       count(*) FILTER (WHERE status = 'slow_moving') AS slow_moving_skus,
       count(*) FILTER (WHERE status = 'stockout_risk') AS stockout_risk_skus,
       count(*) AS sku_count
FROM position
