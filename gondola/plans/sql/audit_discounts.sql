-- Discounted offers against the prices of the same listing in the 30 days before.
WITH o AS (SELECT DISTINCT ON (seq) * FROM offer_log WHERE price > 0)
SELECT d.seq, any_value(d.source_id) AS source_id, any_value(d.market) AS market,
       any_value(d.collected_at) AS collected_at, any_value(d.price) AS price, any_value(d.list_price) AS list_price,
       min(e.price) AS lowest_price, max(e.price) >= any_value(d.list_price) AS list_price_charged
FROM o d LEFT JOIN o e ON e.source_id = d.source_id AND e.market = d.market
  AND e.collected_at >= d.collected_at - INTERVAL 30 DAY AND e.collected_at < d.collected_at
WHERE d.list_price > d.price
GROUP BY d.seq
