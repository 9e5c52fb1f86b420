WITH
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
grades AS (SELECT NULL AS brand_id),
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
)
SELECT brand_id, avg_lead_days, min_lead_days, max_lead_days, lines FROM lead_b WHERE avg_lead_days > 180
