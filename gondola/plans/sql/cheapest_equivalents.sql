-- Cheapest latest offer among each product's equivalents.
WITH lp AS (
  SELECT product_id, market_id, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, market_id
                                 ORDER BY collected_at DESC, price ASC) AS rn
    FROM price_facts) WHERE rn = 1),
o AS (
  SELECT e.product_id_a, e.product_id_b, e.score, lp.market_id, lp.price
  FROM equivalent_edges e JOIN lp ON lp.product_id = e.product_id_b)
SELECT product_id_a AS product_id, product_id_b AS equivalent_id, market_id, price, score FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id_a
                               ORDER BY price, score DESC, market_id, product_id_b) AS rn FROM o)
WHERE rn = 1
