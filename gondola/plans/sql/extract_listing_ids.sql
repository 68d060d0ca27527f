-- Listed ids and declared totals of successful search grid pages.
WITH p AS (
  SELECT page_seq, run_id, category, body FROM landed_pages
  WHERE format = 'grid' AND http_status = 200 AND json_valid(body)
    AND json_type(body, '$.productSearch.productIds') = 'ARRAY')
SELECT p.page_seq, CAST(e.key AS INTEGER) AS position, p.run_id,
       json_extract_string(e.value, '$.productID') AS source_id,
       TRY_CAST(json_extract_string(p.body, '$.productSearch.count') AS INTEGER) AS declared_count,
       p.category
FROM p, json_each(json_extract(p.body, '$.productSearch.productIds')) e
