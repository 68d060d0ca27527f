-- The fact table after appending the changed prices not already present.
WITH s AS (
  SELECT source_id, market,
         COALESCE(NULLIF(name_norm, ''), NULLIF(name, '')) AS name_key,
         COALESCE(NULLIF(price, 0), NULLIF(legacy_price, 0)) AS price,
         COALESCE(collected_at, legacy_collected_at,
                  (SELECT max(collected_at) FROM listing_state)) AS collected_at
  FROM listing_state),
r AS (
  SELECT md5(s.name_key) AS product_id, m.market_id, s.price, s.collected_at, s.source_id
  FROM s JOIN (SELECT DISTINCT market, market_id FROM market_names) m USING (market)
  WHERE s.name_key IS NOT NULL AND s.price IS NOT NULL),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, market_id
                                 ORDER BY collected_at DESC, price ASC, source_id ASC) AS rn
    FROM r) WHERE rn = 1),
lp AS (
  SELECT product_id, market_id, price, collected_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, market_id
                                 ORDER BY collected_at DESC, price ASC) AS rn
    FROM price_facts) WHERE rn = 1),
changed AS (
  SELECT DISTINCT b.product_id, b.market_id, b.price, b.collected_at
  FROM best b LEFT JOIN lp ON lp.product_id = b.product_id AND lp.market_id = b.market_id
  WHERE lp.price IS NULL OR (b.price <> lp.price AND b.collected_at > lp.collected_at))
SELECT product_id, market_id, price, collected_at, data_source, promo FROM price_facts
UNION ALL
SELECT c.product_id, c.market_id, c.price, c.collected_at, 'scraping', false FROM changed c
WHERE NOT EXISTS (
  SELECT 1 FROM price_facts f
  WHERE f.product_id = c.product_id AND f.market_id = c.market_id
    AND f.collected_at = c.collected_at AND f.price = c.price)
