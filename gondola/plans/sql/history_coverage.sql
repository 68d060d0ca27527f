-- Progress of the history migration.
SELECT count(*) AS total,
       count(*) FILTER (WHERE history IS NULL) AS pending,
       count(*) FILTER (WHERE len(history) > 0) AS with_history,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * (count(*) - count(*) FILTER (WHERE history IS NULL)) / count(*) END AS pct_migrated,
       (SELECT count(*) FROM legacy_prices) AS legacy_rows
FROM listing_state
