-- Shelf label and last path segment of each category key.
SELECT category_key,
       upper(strip_accents(replace(
         CASE WHEN contains(category_key, '-') THEN regexp_extract(category_key, '^(.*)-[^-]*$', 1)
              ELSE category_key END, '-', ' '))) AS label,
       regexp_extract(category_key, '([^/]+)/*$', 1) AS last_segment
FROM (SELECT DISTINCT category_key FROM landed_pages)
