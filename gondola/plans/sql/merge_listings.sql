-- Offers folded into the listing state (every column but the name key).
WITH o AS (SELECT DISTINCT * FROM offer_log WHERE price > 0),
s AS (SELECT * FROM listing_state),
f AS (
  SELECT o.*, s.collected_at AS state_time,
         CASE WHEN s.history IS NULL OR len(s.history) = 0 THEN NULL ELSE s.history[-1].price END AS seed,
         COALESCE(len(s.history), 0) > 0 AS has_history
  FROM o LEFT JOIN s ON s.source_id = o.source_id AND s.market = o.market
  WHERE s.collected_at IS NULL OR o.collected_at > s.collected_at),
l AS (
  SELECT *, lag(price) OVER (PARTITION BY source_id, market ORDER BY collected_at, seq) AS prev,
         row_number() OVER (PARTITION BY source_id, market ORDER BY collected_at DESC, seq DESC) AS newest
  FROM f),
e AS (
  SELECT source_id, market,
         list(struct_pack(day := CAST(collected_at AS DATE), price := price) ORDER BY collected_at, seq)
           FILTER (WHERE CASE WHEN prev IS NULL THEN (NOT has_history OR seed IS DISTINCT FROM price)
                              ELSE prev <> price END) AS entries,
         min(price) AS lo, max(price) AS hi
  FROM l GROUP BY source_id, market),
n AS (SELECT l.*, e.entries, e.lo, e.hi FROM l JOIN e USING (source_id, market) WHERE l.newest = 1)
SELECT COALESCE(s.source_id, n.source_id) AS source_id, COALESCE(s.market, n.market) AS market,
       CASE WHEN n.seq IS NULL THEN s.branch ELSE n.branch END AS branch,
       CASE WHEN n.seq IS NULL THEN s.ean ELSE n.ean END AS ean,
       CASE WHEN n.seq IS NULL THEN s.name ELSE n.name END AS name,
       CASE WHEN n.seq IS NULL THEN s.brand ELSE n.brand END AS brand,
       CASE WHEN n.seq IS NULL THEN s.category ELSE n.category END AS category,
       CASE WHEN n.seq IS NULL THEN s.subcategory ELSE n.subcategory END AS subcategory,
       CASE WHEN n.seq IS NULL THEN s.price ELSE n.price END AS price,
       CASE WHEN n.seq IS NULL THEN s.list_price ELSE n.list_price END AS list_price,
       CASE WHEN n.seq IS NULL THEN s.image_url ELSE n.image_url END AS image_url,
       CASE WHEN n.seq IS NULL THEN s.product_url ELSE n.product_url END AS product_url,
       CASE WHEN n.seq IS NULL THEN s.is_kg ELSE n.is_kg END AS is_kg,
       CASE WHEN n.seq IS NULL THEN s.status ELSE n.status END AS status,
       CASE WHEN n.seq IS NULL THEN s.collected_at ELSE n.collected_at END AS collected_at,
       CASE WHEN n.seq IS NULL THEN s.history
            ELSE list_concat(COALESCE(s.history, []), COALESCE(n.entries, [])) END AS history,
       CASE WHEN n.seq IS NULL THEN s.n_points
            ELSE CAST(len(list_concat(COALESCE(s.history, []), COALESCE(n.entries, []))) AS BIGINT) END AS n_points,
       CASE WHEN s.min_price IS NULL THEN n.lo WHEN n.lo IS NULL THEN s.min_price
            ELSE least(s.min_price, n.lo) END AS min_price,
       CASE WHEN s.max_price IS NULL THEN n.hi WHEN n.hi IS NULL THEN s.max_price
            ELSE greatest(s.max_price, n.hi) END AS max_price,
       s.legacy_price, s.legacy_collected_at
FROM s FULL OUTER JOIN n ON s.source_id = n.source_id AND s.market = n.market
