-- New products keep a valid barcode no product holds and no smaller new name claims.
WITH k AS (
  SELECT l.*, COALESCE(NULLIF(l.name_norm, ''), NULLIF(l.name, '')) AS name_key FROM listing_state l),
f AS (
  SELECT name_key, ean FROM (
    SELECT name_key, ean,
           row_number() OVER (PARTITION BY name_key ORDER BY market, source_id) AS rn
    FROM k WHERE name_key IS NOT NULL) WHERE rn = 1),
n AS (
  SELECT f.name_key,
         CASE WHEN regexp_full_match(f.ean, '[0-9]{8}|[0-9]{13}') THEN f.ean END AS candidate
  FROM f WHERE f.name_key NOT IN (SELECT name FROM product_catalog)),
free AS (
  SELECT candidate, min(name_key) AS winner FROM n
  WHERE candidate IS NOT NULL
    AND candidate NOT IN (SELECT barcode FROM product_catalog WHERE barcode IS NOT NULL)
  GROUP BY candidate)
SELECT n.name_key, CASE WHEN free.winner = n.name_key THEN n.candidate END AS barcode
FROM n LEFT JOIN free USING (candidate)
