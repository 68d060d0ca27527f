-- One catalogue candidate per name key: newest, then lowest market id, then source id.
WITH s AS (
  SELECT l.*, COALESCE(NULLIF(l.name_norm, ''), NULLIF(l.name, '')) AS name_key,
         COALESCE(NULLIF(l.price, 0), NULLIF(l.legacy_price, 0)) AS sync_price,
         COALESCE(l.collected_at, l.legacy_collected_at,
                  (SELECT max(collected_at) FROM listing_state)) AS sync_time
  FROM listing_state l),
m AS (
  SELECT s.*, n.market_id FROM s
  LEFT JOIN (SELECT DISTINCT market, market_id FROM market_names) n USING (market)
  WHERE s.name_key IS NOT NULL AND s.sync_price IS NOT NULL)
SELECT name_key, source_id, market, brand, ean, image_url, category FROM (
  SELECT *, row_number() OVER (PARTITION BY name_key
                               ORDER BY sync_time DESC, market_id ASC NULLS LAST, source_id ASC) AS rn
  FROM m) WHERE rn = 1
