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
)
SELECT vendor_id, year(invoice_date) AS year, month(invoice_date) AS month, count(*) AS invoices,
       CAST(sum(amount) AS DECIMAL(20,2)) AS dollars, CAST(sum(freight_amount) AS DECIMAL(20,2)) AS freight,
       CASE WHEN sum(amount) <> 0 THEN CAST(sum(freight_amount) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS freight_share
FROM inv GROUP BY 1, 2, 3
