-- Listing state rebuilt from the whole offer log (every column but the name key).
WITH o AS (SELECT DISTINCT * FROM offer_log WHERE price > 0),
l AS (
  SELECT *, lag(price) OVER (PARTITION BY source_id, market ORDER BY collected_at, seq) AS prev,
         row_number() OVER (PARTITION BY source_id, market ORDER BY collected_at DESC, seq DESC) AS newest
  FROM o),
h AS (
  SELECT source_id, market,
         list(struct_pack(day := CAST(collected_at AS DATE), price := price) ORDER BY collected_at, seq)
           FILTER (WHERE prev IS NULL OR prev <> price) AS history,
         min(price) AS min_price, max(price) AS max_price
  FROM l GROUP BY source_id, market)
SELECT l.source_id, l.market, l.name, l.price, l.collected_at, h.history,
       CAST(len(h.history) AS BIGINT) AS n_points, h.min_price, h.max_price
FROM l JOIN h USING (source_id, market) WHERE l.newest = 1
