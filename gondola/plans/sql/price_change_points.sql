-- Offers whose price differs from the listing's previous offer.
WITH o AS (
  SELECT DISTINCT seq, source_id, market, collected_at, price
  FROM offer_log WHERE price > 0),
l AS (
  SELECT *, lag(price) OVER (PARTITION BY source_id, market ORDER BY collected_at, seq) AS prev
  FROM o)
SELECT seq, source_id, market, collected_at, price FROM l
WHERE prev IS NULL OR prev <> price
