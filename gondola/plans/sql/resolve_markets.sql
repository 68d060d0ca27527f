-- Each distinct bronze market with its id by exact name, null when unknown.
SELECT l.market, m.market_id
FROM (SELECT DISTINCT market FROM listing_state) l
LEFT JOIN (SELECT DISTINCT market, market_id FROM market_names) m USING (market)
