SELECT 'opening_stock' AS table_name, (SELECT count(*) FROM opening_stock) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM opening_stock)) AS distinct_rows,
       (SELECT count(*) FROM opening_stock) - (SELECT count(*) FROM (SELECT DISTINCT * FROM opening_stock)) AS duplicate_rows
UNION ALL
SELECT 'sales_log', (SELECT count(*) FROM sales_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_log)),
       (SELECT count(*) FROM sales_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_log))
UNION ALL
SELECT 'purchase_lines', (SELECT count(*) FROM purchase_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines)),
       (SELECT count(*) FROM purchase_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines))
UNION ALL
SELECT 'purchase_invoices', (SELECT count(*) FROM purchase_invoices), (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_invoices)),
       (SELECT count(*) FROM purchase_invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_invoices))
