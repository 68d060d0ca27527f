-- Latest fact per product and market: newest time, then lowest price.
SELECT product_id, market_id, price, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, market_id
                               ORDER BY collected_at DESC, price ASC) AS rn
  FROM price_facts) WHERE rn = 1
