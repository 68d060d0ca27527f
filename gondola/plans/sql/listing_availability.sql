-- Unbroken spans of a market's runs in which a listing has a priced offer.
WITH seen AS (SELECT DISTINCT source_id, market, run_id FROM offer_log WHERE price > 0),
runs AS (
  SELECT market, run_id, row_number() OVER (PARTITION BY market ORDER BY run_id) AS n
  FROM (SELECT DISTINCT market, run_id FROM seen)),
placed AS (
  SELECT source_id, market, run_id, n, n - row_number() OVER (PARTITION BY source_id, market ORDER BY n) AS span
  FROM seen JOIN runs USING (market, run_id)),
spans AS (
  SELECT source_id, market, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS runs,
         min(n) AS a, max(n) AS b
  FROM placed GROUP BY source_id, market, span)
SELECT source_id, market, first_run, last_run, runs,
       a - lag(b) OVER (PARTITION BY source_id, market ORDER BY a) - 1 AS missed_before,
       last_run = (SELECT max(run_id) FROM runs r WHERE r.market = spans.market) AS on_sale
FROM spans
