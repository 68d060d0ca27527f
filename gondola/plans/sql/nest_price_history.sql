-- Legacy flat rows nested into one time-ordered history per listing.
WITH r AS (
  SELECT seq, source_id, market, price,
         TRY_CAST(substr(trim(observed), 1, 10) AS DATE) AS day,
         TRY_CAST(trim(observed) AS TIMESTAMP) AS ts
  FROM legacy_prices WHERE price IS NOT NULL),
k AS (SELECT *, COALESCE(ts, CAST(day AS TIMESTAMP)) AS t FROM r WHERE day IS NOT NULL)
SELECT source_id, market,
       list(struct_pack(day := day, price := price) ORDER BY t, seq) AS history,
       count(*) AS n_points, min(price) AS min_price, max(price) AS max_price
FROM k GROUP BY source_id, market
