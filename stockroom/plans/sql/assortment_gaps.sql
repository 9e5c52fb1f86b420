-- Brands sold by more than half of the five stores most like a store, but neither sold nor stocked there.
WITH sold AS (
    SELECT store, replace(brand, '"', '') AS brand, sum(CAST(replace(sales_dollars, '"', '') AS DECIMAL(10,2))) AS revenue
    FROM sales_log GROUP BY ALL
),
pairs AS (
    SELECT a.store, b.store AS peer, (SELECT count(*) FROM sold x JOIN sold y USING (brand) WHERE x.store = a.store AND y.store = b.store) AS shared,
           (SELECT count(DISTINCT brand) FROM sold WHERE store IN (a.store, b.store)) AS either
    FROM (SELECT DISTINCT store FROM sold) a JOIN (SELECT DISTINCT store FROM sold) b ON a.store <> b.store
),
peers AS (
    SELECT store, peer FROM pairs
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY shared / either DESC, peer) <= 5
)
SELECT CAST(p.store AS INTEGER) AS store_id, s.brand AS brand_id, count(*) AS peers_selling,
       CAST(sum(s.revenue) AS DOUBLE) / count(*) AS peer_revenue
FROM peers p JOIN sold s ON s.store = p.peer
WHERE NOT EXISTS (FROM sold o WHERE o.store = p.store AND o.brand = s.brand)
  AND NOT EXISTS (FROM opening_stock o WHERE o.store = p.store AND replace(o.brand, '"', '') = s.brand)
GROUP BY p.store, s.brand
HAVING 2 * count(*) > (SELECT count(*) FROM peers q WHERE q.store = p.store)
