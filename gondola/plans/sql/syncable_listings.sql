-- Publishable listings: key, price and time with legacy fallbacks.
WITH s AS (
  SELECT source_id, market,
         COALESCE(NULLIF(name_norm, ''), NULLIF(name, '')) AS name_key,
         COALESCE(NULLIF(price, 0), NULLIF(legacy_price, 0)) AS price,
         COALESCE(collected_at, legacy_collected_at,
                  (SELECT max(collected_at) FROM listing_state)) AS collected_at
  FROM listing_state)
SELECT source_id, market, name_key, md5(name_key) AS product_id, price, collected_at
FROM s WHERE name_key IS NOT NULL AND price IS NOT NULL
