-- All-time extremes per listing: stored values merged with new offers.
WITH n AS (
  SELECT source_id, market, min(price) AS lo, max(price) AS hi
  FROM offer_log WHERE price > 0 GROUP BY source_id, market)
SELECT COALESCE(s.source_id, n.source_id) AS source_id,
       COALESCE(s.market, n.market) AS market,
       CASE WHEN s.min_price IS NULL THEN n.lo WHEN n.lo IS NULL THEN s.min_price
            ELSE least(s.min_price, n.lo) END AS min_price,
       CASE WHEN s.max_price IS NULL THEN n.hi WHEN n.hi IS NULL THEN s.max_price
            ELSE greatest(s.max_price, n.hi) END AS max_price
FROM (SELECT DISTINCT source_id, market, min_price, max_price FROM listing_state) s
FULL OUTER JOIN n ON s.source_id = n.source_id AND s.market = n.market
