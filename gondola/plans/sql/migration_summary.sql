-- Outcome counts of the full migration.
WITH k AS (
  SELECT l.*, COALESCE(NULLIF(l.name_norm, ''), NULLIF(l.name, '')) AS name_key FROM listing_state l),
products AS (
  SELECT name AS name_key, product_id FROM product_catalog
  UNION ALL
  SELECT DISTINCT name_key, md5(name_key) FROM k
  WHERE name_key IS NOT NULL AND name_key NOT IN (SELECT name FROM product_catalog)),
l AS (
  SELECT k.*, m.market_id FROM k JOIN (SELECT DISTINCT market, market_id FROM market_names) m USING (market)),
cur AS (
  SELECT source_id, market, name_key, market_id, collected_at, price FROM l
  WHERE price IS NOT NULL AND price <> 0),
hist AS (
  SELECT source_id, market, name_key, market_id, CAST(h.day AS TIMESTAMP) AS collected_at, h.price AS price
  FROM (SELECT source_id, market, name_key, market_id, collected_at, unnest(history) AS h FROM l)
  WHERE h.price <> 0 AND h.day IS DISTINCT FROM CAST(collected_at AS DATE)),
cand AS (
  SELECT u.source_id, u.market, p.product_id, u.market_id, u.collected_at, u.price
  FROM (SELECT * FROM cur UNION ALL SELECT * FROM hist) u JOIN products p USING (name_key)),
emitted AS (
  SELECT DISTINCT product_id, market_id, collected_at, price FROM cand c
  WHERE NOT EXISTS (
    SELECT 1 FROM price_facts f
    WHERE f.product_id = c.product_id AND f.market_id = c.market_id
      AND f.collected_at = c.collected_at AND f.price = c.price)),
priced AS (
  SELECT DISTINCT c.source_id, c.market FROM cand c
  JOIN emitted e USING (product_id, market_id, collected_at, price))
SELECT (SELECT count(*) FROM listing_state) AS total,
       (SELECT count(DISTINCT name_key) FROM k
         WHERE name_key IS NOT NULL AND name_key NOT IN (SELECT name FROM product_catalog)) AS new_products,
       (SELECT count(DISTINCT name_key) FROM k
         WHERE name_key IN (SELECT name FROM product_catalog)) AS existing_products,
       (SELECT count(*) FROM priced) AS priced_listings,
       (SELECT count(*) FROM emitted) - (SELECT count(*) FROM priced) AS history_facts,
       (SELECT count(*) FROM k WHERE name_key IS NULL) AS errors
