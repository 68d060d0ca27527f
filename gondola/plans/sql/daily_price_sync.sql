-- Daily price facts without the day column: one per product, market and collection day.
WITH r AS (
  SELECT c.product_id, m.market_id, l.collected_at, l.price, l.source_id,
         CAST(l.collected_at AS DATE) AS day
  FROM listing_state l
  JOIN (SELECT DISTINCT market, market_id FROM market_names) m USING (market)
  JOIN product_catalog c ON c.name = COALESCE(NULLIF(l.name_norm, ''), NULLIF(l.name, ''))
  WHERE l.collected_at >= (SELECT max(collected_at) FROM listing_state) - INTERVAL 24 HOUR
    AND l.price IS NOT NULL AND l.price <> 0),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, market_id, day
                                 ORDER BY collected_at, price, source_id) AS rn
    FROM r) WHERE rn = 1)
SELECT b.product_id, b.market_id, b.price, b.collected_at,
       'scraping' AS data_source, false AS promo
FROM best b
WHERE NOT EXISTS (
  SELECT 1 FROM price_facts f
  WHERE f.product_id = b.product_id AND f.market_id = b.market_id
    AND CAST(f.collected_at AS DATE) = b.day)
