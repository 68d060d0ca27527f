-- Legacy listings without a history field with their nested legacy series.
WITH r AS (
  SELECT seq, source_id, market, price,
         TRY_CAST(substr(trim(observed), 1, 10) AS DATE) AS day,
         TRY_CAST(trim(observed) AS TIMESTAMP) AS ts
  FROM legacy_prices WHERE price IS NOT NULL),
k AS (SELECT *, COALESCE(ts, CAST(day AS TIMESTAMP)) AS t FROM r WHERE day IS NOT NULL),
n AS (
  SELECT source_id, market,
         list(struct_pack(day := day, price := price) ORDER BY t, seq) AS history,
         count(*) AS n_points, min(price) AS min_price, max(price) AS max_price
  FROM k GROUP BY source_id, market)
SELECT l.source_id, l.market, n.history IS NULL AS pending, n.history, n.n_points, n.min_price, n.max_price
FROM listing_state l LEFT JOIN n ON n.source_id = l.source_id AND n.market = l.market
WHERE l.history IS NULL AND COALESCE(l.source_id, '') <> '' AND COALESCE(l.market, '') <> ''
