-- Listings that keep a history field, even an empty one.
SELECT source_id, market, history, n_points FROM listing_state WHERE history IS NOT NULL
