-- Ordered units that arrived, and arrived by the promised day, per vendor.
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
  SELECT v, po, sku, sum(units) AS qty, max(due) AS due FROM ordered GROUP BY v, po, sku),
filled AS (
  SELECT i.v, i.po, i.sku, i.qty, coalesce(sum(l.units), 0) AS got,
         coalesce(sum(l.units) FILTER (i.due IS NULL OR l.received <= i.due), 0) AS in_time
  FROM items i LEFT JOIN lines l USING (v, po, sku) GROUP BY ALL),
counted AS (
  SELECT v, qty, least(greatest(got, 0), qty) AS got, least(greatest(in_time, 0), qty) AS in_time FROM filled)
SELECT v AS vendor_id, sum(qty) AS ordered_units, sum(got) AS delivered_units, sum(in_time) AS on_time_units,
       sum(got) / nullif(sum(qty), 0) AS fill_rate, sum(in_time) / nullif(sum(qty), 0) AS on_time_rate
FROM counted GROUP BY v
