-- Orders and SKUs with fewer units received by 15 December than ordered by then.
WITH ordered AS (
  SELECT vendor_number AS v, po_number AS po, replace(inventory_id, '"', '') AS sku,
         CAST(replace(ordered_quantity, '"', '') AS BIGINT) AS units,
         CASE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(po_date, '"', '') AS DATE)
              WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]+') AND try_cast(replace(po_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465
              THEN DATE '1899-12-30' + CAST(replace(po_date, '"', '') AS INTEGER) END AS ordered_on,
         CASE WHEN regexp_full_match(replace(expected_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(expected_date, '"', '') AS DATE)
              WHEN regexp_full_match(replace(expected_date, '"', ''), '[0-9]+') AND try_cast(replace(expected_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465
              THEN DATE '1899-12-30' + CAST(replace(expected_date, '"', '') AS INTEGER) END AS due
  FROM (SELECT DISTINCT * FROM order_lines)),
lines AS (
  SELECT vendor_number AS v, po_number AS po, replace(inventory_id, '"', '') AS sku,
         CAST(replace(quantity, '"', '') AS BIGINT) AS units,
         CASE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(receiving_date, '"', '') AS DATE)
              WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]+') AND try_cast(replace(receiving_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465
              THEN DATE '1899-12-30' + CAST(replace(receiving_date, '"', '') AS INTEGER) END AS received
  FROM purchase_lines),
items AS (
  SELECT po, sku, min(v) AS v, sum(units) AS qty, max(due) AS due
  FROM ordered WHERE ordered_on <= DATE '2016-12-15' GROUP BY po, sku),
filled AS (
  SELECT i.po, i.sku, i.v, i.qty, i.due, coalesce(sum(l.units), 0) AS got
  FROM items i LEFT JOIN lines l ON l.po = i.po AND l.sku = i.sku AND l.received <= DATE '2016-12-15'
  GROUP BY ALL)
SELECT po AS po_number, sku AS sku_id, v AS vendor_id, qty AS ordered_qty, got AS received_qty, qty - got AS open_qty,
       due AS expected_date, CASE WHEN due IS NOT NULL THEN greatest(0, DATE '2016-12-15' - due) END AS days_overdue
FROM filled WHERE qty > got
