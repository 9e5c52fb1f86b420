WITH
inv AS (
    SELECT DISTINCT po_number, vendor_id, vendor_name, order_date, invoice_date, pay_date,
           qty, amount, freight_amount, approval
    FROM (SELECT TRY_CAST(po_number AS BIGINT) AS po_number, TRY_CAST(vendor_number AS INTEGER) AS vendor_id,
                 replace(vendor_name, '"', '') AS vendor_name,
                 CASE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(po_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(po_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(po_date, '"', '') AS INTEGER) END AS order_date,
                 CASE WHEN regexp_full_match(replace(invoice_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(invoice_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(invoice_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(invoice_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(invoice_date, '"', '') AS INTEGER) END AS invoice_date,
                 CASE WHEN regexp_full_match(replace(pay_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(pay_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(pay_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(pay_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(pay_date, '"', '') AS INTEGER) END AS pay_date,
                 TRY_CAST(replace(quantity, '"', '') AS BIGINT) AS qty, quantity,
                 TRY_CAST(replace(dollars, '"', '') AS DECIMAL(20,2)) AS amount, dollars,
                 TRY_CAST(replace(freight, '"', '') AS DECIMAL(20,2)) AS freight_amount, freight,
                 replace(approval, '"', '') AS approval
          FROM purchase_invoices)
    WHERE (quantity IS NULL OR qty IS NOT NULL) AND (dollars IS NULL OR amount IS NOT NULL)
      AND (freight IS NULL OR freight_amount IS NOT NULL)
),
received AS (
    SELECT po_number, max(receiving_date) AS last_received
    FROM (SELECT po_number, CASE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(replace(receiving_date, '"', ''), '%Y-%m-%d')::DATE WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(receiving_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN DATE '1899-12-30' + TRY_CAST(replace(receiving_date, '"', '') AS INTEGER) END AS receiving_date,
                 quantity, TRY_CAST(replace(quantity, '"', '') AS INTEGER) AS qty,
                 dollars, TRY_CAST(replace(dollars, '"', '') AS DECIMAL(10,2)) AS amount,
                 purchase_price, TRY_CAST(replace(purchase_price, '"', '') AS DECIMAL(10,2)) AS price
          FROM purchase_lines)
    WHERE po_number IS NOT NULL AND (quantity IS NULL OR qty IS NOT NULL)
      AND (dollars IS NULL OR amount IS NOT NULL) AND (purchase_price IS NULL OR price IS NOT NULL)
    GROUP BY po_number
),
gaps AS (
    SELECT i.vendor_id, i.vendor_name,
           i.invoice_date - i.order_date AS order_gap,
           i.invoice_date - r.last_received AS receipt_gap,
           i.pay_date - i.invoice_date AS pay_gap
    FROM inv i LEFT JOIN received r ON i.po_number = r.po_number
)
SELECT vendor_id, min(vendor_name) AS vendor_name, count(*) AS invoices,
       count(receipt_gap) AS received_invoices,
       avg(order_gap)::DOUBLE AS avg_order_to_invoice_days,
       avg(receipt_gap)::DOUBLE AS avg_receipt_to_invoice_days,
       avg(pay_gap)::DOUBLE AS avg_invoice_to_pay_days,
       max(pay_gap)::INTEGER AS max_invoice_to_pay_days,
       count(*) FILTER (WHERE receipt_gap < 0) AS invoiced_before_receipt
FROM gaps GROUP BY vendor_id
