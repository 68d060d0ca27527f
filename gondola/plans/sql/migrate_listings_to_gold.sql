-- Unnested facts of every listing, new products included, minus facts already present.
WITH l AS (
  SELECT s.*, m.market_id, COALESCE(NULLIF(s.name_norm, ''), s.name) AS name_key
  FROM listing_state s JOIN (SELECT DISTINCT market, market_id FROM market_names) m USING (market)),
cur AS (
  SELECT name_key, market_id, collected_at, price FROM l
  WHERE price IS NOT NULL AND price <> 0),
hist AS (
  SELECT name_key, market_id, CAST(h.day AS TIMESTAMP) AS collected_at, h.price AS price
  FROM (SELECT name_key, market_id, collected_at, unnest(history) AS h FROM l)
  WHERE h.price <> 0 AND h.day IS DISTINCT FROM CAST(collected_at AS DATE)),
products AS (
  SELECT name AS name_key, product_id FROM product_catalog
  UNION ALL
  SELECT DISTINCT k, md5(k) FROM (
    SELECT COALESCE(NULLIF(name_norm, ''), NULLIF(name, '')) AS k FROM listing_state)
  WHERE k IS NOT NULL AND k NOT IN (SELECT name FROM product_catalog)),
c AS (
  SELECT DISTINCT p.product_id, u.market_id, u.collected_at, u.price
  FROM (SELECT * FROM cur UNION ALL SELECT * FROM hist) u
  JOIN products p ON p.name_key = u.name_key)
SELECT c.product_id, c.market_id, c.price, c.collected_at, 'scraping' AS data_source, false AS promo
FROM c WHERE NOT EXISTS (
  SELECT 1 FROM price_facts f
  WHERE f.product_id = c.product_id AND f.market_id = c.market_id
    AND f.collected_at = c.collected_at AND f.price = c.price)
