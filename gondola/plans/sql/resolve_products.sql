-- Publishable listings that find a catalogue product by exact name.
WITH s AS (
  SELECT source_id, market,
         COALESCE(NULLIF(name_norm, ''), NULLIF(name, '')) AS name_key,
         COALESCE(NULLIF(price, 0), NULLIF(legacy_price, 0)) AS price,
         COALESCE(collected_at, legacy_collected_at,
                  (SELECT max(collected_at) FROM listing_state)) AS collected_at
  FROM listing_state)
SELECT s.source_id, s.market, c.product_id, s.price, s.collected_at
FROM s JOIN product_catalog c ON c.name = s.name_key
WHERE s.price IS NOT NULL
