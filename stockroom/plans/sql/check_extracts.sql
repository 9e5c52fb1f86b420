-- Each rule answers true, false or null for a line.
WITH answers AS (
    SELECT 'opening_stock' AS extract, 'key_matches' AS rule, CASE WHEN regexp_matches(replace(inventory_id, '"', ''), '_.*_') THEN
           TRY_CAST(split_part(replace(inventory_id, '"', ''), '_', 1) AS INTEGER) = store
           AND regexp_extract(replace(inventory_id, '"', ''), '_([^_]*)$', 1) = replace(brand, '"', '') END AS kept
    FROM opening_stock
    UNION ALL
    SELECT 'sales_log' AS extract, 'key_matches' AS rule, CASE WHEN regexp_matches(replace(inventory_id, '"', ''), '_.*_') THEN
           TRY_CAST(split_part(replace(inventory_id, '"', ''), '_', 1) AS INTEGER) = store
           AND regexp_extract(replace(inventory_id, '"', ''), '_([^_]*)$', 1) = replace(brand, '"', '') END AS kept
    FROM sales_log
    UNION ALL
    SELECT 'purchase_lines' AS extract, 'key_matches' AS rule, CASE WHEN regexp_matches(replace(inventory_id, '"', ''), '_.*_') THEN
           TRY_CAST(split_part(replace(inventory_id, '"', ''), '_', 1) AS INTEGER) = store
           AND regexp_extract(replace(inventory_id, '"', ''), '_([^_]*)$', 1) = replace(brand, '"', '') END AS kept
    FROM purchase_lines
    UNION ALL
    SELECT 'sales_log' AS extract, 'amount_matches' AS rule, TRY_CAST(replace(sales_quantity, '"', '') AS INTEGER) * TRY_CAST(replace(sales_price, '"', '') AS DECIMAL(10,2)) = TRY_CAST(replace(sales_dollars, '"', '') AS DECIMAL(10,2)) AS kept
    FROM sales_log
    UNION ALL
    SELECT 'purchase_lines' AS extract, 'amount_matches' AS rule, TRY_CAST(replace(quantity, '"', '') AS INTEGER) * TRY_CAST(replace(purchase_price, '"', '') AS DECIMAL(10,2)) = TRY_CAST(replace(dollars, '"', '') AS DECIMAL(10,2)) AS kept
    FROM purchase_lines
    UNION ALL
    SELECT 'purchase_lines' AS extract, 'lead_time_plausible' AS rule, CASE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(receiving_date, '"', '') AS DATE) WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]+') AND TRY_CAST(replace(receiving_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(receiving_date, '"', '') AS INTEGER) END
           - CASE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(po_date, '"', '') AS DATE) WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]+') AND TRY_CAST(replace(po_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(po_date, '"', '') AS INTEGER) END BETWEEN 0 AND 180 AS kept
    FROM purchase_lines
)
SELECT extract, rule, count(*) FILTER (kept) AS passed_lines, count(*) FILTER (NOT kept) AS broken_lines,
       count(*) FILTER (kept IS NULL) AS unchecked_lines
FROM answers GROUP BY extract, rule
