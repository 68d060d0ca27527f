-- Facts, price changes and the last change per product and market.
-- Of several facts at one time the lowest price counts.
WITH t AS (
  SELECT product_id, market_id, collected_at, min(price) AS price, count(*) AS n
  FROM price_facts GROUP BY ALL),
l AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id, market_id ORDER BY collected_at) AS prev,
         row_number() OVER (PARTITION BY product_id, market_id ORDER BY collected_at) AS pos
  FROM t),
c AS (SELECT *, pos > 1 AND prev IS DISTINCT FROM price AS changed FROM l),
lp AS (
  SELECT product_id, market_id, price AS last_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, market_id
                                 ORDER BY collected_at DESC, price ASC) AS rn
    FROM price_facts) WHERE rn = 1)
SELECT c.product_id, c.market_id, CAST(sum(n) AS BIGINT) AS facts, count(*) FILTER (WHERE changed) AS changes,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen,
       any_value(lp.last_price) AS last_price,
       max(collected_at) FILTER (WHERE changed) AS last_change_at
FROM c JOIN lp USING (product_id, market_id)
GROUP BY c.product_id, c.market_id
