SELECT date_column, form, count(*) AS lines,
       count(*) / (SELECT count(*) FROM purchase_lines) AS share
FROM (
SELECT 'po_date' AS date_column,
       CASE WHEN replace(po_date, '"', '') IS NULL OR replace(po_date, '"', '') IN ('', 'n/a') THEN 'missing'
            WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(replace(po_date, '"', ''), '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_full_match(replace(po_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(po_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN 'serial'
            ELSE 'invalid' END AS form
FROM purchase_lines
UNION ALL
SELECT 'receiving_date' AS date_column,
       CASE WHEN replace(receiving_date, '"', '') IS NULL OR replace(receiving_date, '"', '') IN ('', 'n/a') THEN 'missing'
            WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(replace(receiving_date, '"', ''), '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_full_match(replace(receiving_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(receiving_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN 'serial'
            ELSE 'invalid' END AS form
FROM purchase_lines
UNION ALL
SELECT 'invoice_date' AS date_column,
       CASE WHEN replace(invoice_date, '"', '') IS NULL OR replace(invoice_date, '"', '') IN ('', 'n/a') THEN 'missing'
            WHEN regexp_full_match(replace(invoice_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(replace(invoice_date, '"', ''), '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_full_match(replace(invoice_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(invoice_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN 'serial'
            ELSE 'invalid' END AS form
FROM purchase_lines
UNION ALL
SELECT 'pay_date' AS date_column,
       CASE WHEN replace(pay_date, '"', '') IS NULL OR replace(pay_date, '"', '') IN ('', 'n/a') THEN 'missing'
            WHEN regexp_full_match(replace(pay_date, '"', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(replace(pay_date, '"', ''), '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_full_match(replace(pay_date, '"', ''), '[0-9]{1,10}') AND TRY_CAST(replace(pay_date, '"', '') AS BIGINT) BETWEEN 1 AND 2958465 THEN 'serial'
            ELSE 'invalid' END AS form
FROM purchase_lines
)
GROUP BY date_column, form
