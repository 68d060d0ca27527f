-- Spread of the latest prices of each product across markets.
WITH lp AS (
  SELECT product_id, market_id, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, market_id
                                 ORDER BY collected_at DESC, price ASC) AS rn
    FROM price_facts) WHERE rn = 1),
c AS (
  SELECT product_id, market_id AS cheapest_market_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price, market_id) AS rn FROM lp)
  WHERE rn = 1)
SELECT product_id, count(*) AS markets, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS spread, any_value(cheapest_market_id) AS cheapest_market_id
FROM lp JOIN c USING (product_id) GROUP BY product_id
