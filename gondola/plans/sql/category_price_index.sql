-- Median latest price per category, market and week of products priced in every market.
WITH f AS (
  SELECT product_id, market_id, price, collected_at FROM price_facts
  WHERE price > 0 AND market_id IN (SELECT market_id FROM market_names)),
weeks AS (
  SELECT CAST(unnest(generate_series(date_trunc('week', min(collected_at))::TIMESTAMP,
                                     date_trunc('week', max(collected_at))::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week
  FROM f),
latest AS (
  SELECT week, product_id, market_id, price
  FROM weeks JOIN f ON f.collected_at < week + INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY week, product_id, market_id ORDER BY collected_at DESC, price) = 1),
counted AS (SELECT *, count(*) OVER (PARTITION BY week, product_id) AS n FROM latest)
SELECT category_id, market_id, week, median(CAST(price AS DOUBLE)) AS median_price, count(*) AS products
FROM counted LEFT JOIN product_catalog USING (product_id)
WHERE n = (SELECT count(DISTINCT market_id) FROM market_names)
GROUP BY category_id, market_id, week
