-- Listings collected in the 24 hours before the latest collection.
SELECT source_id, market, collected_at, price FROM listing_state
WHERE collected_at >= (SELECT max(collected_at) FROM listing_state) - INTERVAL 24 HOUR
