-- Calendar day of each legacy observation value.
SELECT seq, TRY_CAST(substr(trim(observed), 1, 10) AS DATE) AS day FROM legacy_prices
