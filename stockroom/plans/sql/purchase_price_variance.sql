WITH
pl AS (
    SELECT replace(brand, '"', '') AS brand_id, CAST(vendor_number AS INTEGER) AS vendor_id,
           TRY_CAST(replace(purchase_price, '"', '') AS DECIMAL(10,2)) AS purchase_price,
           TRY_CAST(replace(quantity, '"', '') AS INTEGER) AS quantity
    FROM purchase_lines
),
cost AS (
    SELECT replace(brand, '"', '') AS brand_id,
           max(TRY_CAST(replace(purchase_price, '"', '') AS DECIMAL(10,2))) AS unit_cost
    FROM price_list WHERE brand IS NOT NULL GROUP BY 1
),
valued AS (
    SELECT pl.vendor_id, pl.purchase_price, pl.quantity, c.unit_cost,
           c.unit_cost IS NOT NULL AND pl.purchase_price IS NOT NULL AS known
    FROM pl LEFT JOIN cost c ON pl.brand_id = c.brand_id
    WHERE pl.vendor_id IS NOT NULL AND pl.brand_id IS NOT NULL
)
SELECT vendor_id, count(*) AS lines, count(*) FILTER (WHERE known) AS valued_lines,
       CAST(sum(quantity) FILTER (WHERE known) AS BIGINT) AS valued_units,
       CAST(sum(purchase_price * quantity) FILTER (WHERE known) AS DECIMAL(22,2)) AS paid,
       CAST(sum(unit_cost * quantity) FILTER (WHERE known) AS DECIMAL(22,2)) AS at_standard,
       CAST(sum(purchase_price * quantity - unit_cost * quantity) FILTER (WHERE known) AS DECIMAL(22,2)) AS variance,
       CASE WHEN sum(unit_cost * quantity) FILTER (WHERE known) <> 0
            THEN CAST(sum(purchase_price * quantity - unit_cost * quantity) FILTER (WHERE known) AS DOUBLE)
                 / CAST(sum(unit_cost * quantity) FILTER (WHERE known) AS DOUBLE) END AS variance_share,
       count(*) FILTER (WHERE known AND purchase_price <> unit_cost) AS lines_off_standard
FROM valued GROUP BY vendor_id
