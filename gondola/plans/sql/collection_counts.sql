-- Accepted offers per subcategory, category and market, with subtotals.
WITH o AS (SELECT DISTINCT seq, market, category, subcategory FROM offer_log WHERE price > 0)
SELECT market, category, subcategory,
       CASE grouping(market, category, subcategory)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       count(*) AS offers
FROM o GROUP BY ROLLUP (market, category, subcategory)
