-- New facts of syncing the market key 'precocerto': changed prices of its slice.
WITH ids AS (SELECT market_id FROM market_names WHERE market_key = 'precocerto'),
names AS (SELECT market, market_id FROM market_names WHERE market_id IN (SELECT market_id FROM ids)),
sl AS (
  SELECT DISTINCT l.*, n.market_id FROM listing_state l
  JOIN names n ON contains(lower(l.market), lower(n.market))),
ok AS (
  SELECT source_id, market_id, COALESCE(NULLIF(name_norm, ''), NULLIF(name, '')) AS name_key,
         COALESCE(NULLIF(price, 0), NULLIF(legacy_price, 0)) AS sync_price,
         COALESCE(collected_at, legacy_collected_at,
                  (SELECT max(collected_at) FROM listing_state)) AS sync_time
  FROM sl),
best AS (
  SELECT * FROM (
    SELECT md5(name_key) AS product_id, market_id, sync_price AS price, sync_time AS collected_at,
           row_number() OVER (PARTITION BY md5(name_key), market_id
                              ORDER BY sync_time DESC, sync_price ASC, source_id ASC) AS rn
    FROM ok WHERE name_key IS NOT NULL AND sync_price IS NOT NULL) WHERE rn = 1),
lp AS (
  SELECT product_id, market_id, price, collected_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, market_id
                                 ORDER BY collected_at DESC, price ASC) AS rn
    FROM price_facts) WHERE rn = 1)
SELECT b.product_id, b.market_id, b.price, b.collected_at, 'scraping' AS data_source, false AS promo
FROM best b LEFT JOIN lp ON lp.product_id = b.product_id AND lp.market_id = b.market_id
WHERE lp.price IS NULL OR (b.price <> lp.price AND b.collected_at > lp.collected_at)
