-- Listings whose market contains a display name of the key, ignoring case.
SELECT DISTINCT l.source_id, l.market, n.market_id
FROM listing_state l
JOIN market_names n
  ON n.market_id = (SELECT market_id FROM market_names WHERE market_key = 'precocerto')
 AND contains(lower(l.market), lower(n.market))
