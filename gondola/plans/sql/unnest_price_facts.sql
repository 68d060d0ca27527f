-- Current price plus history entries of other days, per resolvable listing.
WITH l AS (
  SELECT s.*, m.market_id, COALESCE(NULLIF(s.name_norm, ''), s.name) AS name_key
  FROM listing_state s JOIN (SELECT DISTINCT market, market_id FROM market_names) m USING (market)),
cur AS (
  SELECT name_key, market_id, collected_at, price FROM l
  WHERE price IS NOT NULL AND price <> 0),
hist AS (
  SELECT name_key, market_id, CAST(h.day AS TIMESTAMP) AS collected_at, h.price AS price
  FROM (SELECT name_key, market_id, collected_at, unnest(history) AS h FROM l)
  WHERE h.price <> 0 AND h.day IS DISTINCT FROM CAST(collected_at AS DATE))
SELECT DISTINCT * FROM (SELECT * FROM cur UNION ALL SELECT * FROM hist)
