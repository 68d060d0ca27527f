-- One raw offer per product of successful REST feed pages.
WITH p AS (
  SELECT page_seq, subcategory, json_extract(body, '$.return.products') AS ps
  FROM landed_pages
  WHERE format = 'feed' AND http_status = 200 AND json_valid(body)
    AND json_type(body, '$.return.products') = 'ARRAY')
SELECT p.page_seq, CAST(e.key AS INTEGER) AS position,
       json_extract_string(e.value, '$.sku') AS sku,
       TRY_CAST(json_extract_string(e.value, '$.catid') AS INTEGER) AS catid,
       json_extract_string(e.value, '$.barcode') AS barcode,
       json_extract_string(e.value, '$.name') AS name,
       TRY_CAST(json_extract_string(e.value, '$.price') AS DECIMAL(12,2)) AS price,
       TRY_CAST(json_extract_string(e.value, '$.offer.offer_connect') AS DECIMAL(12,2)) AS club_price,
       json_extract_string(e.value, '$.imghash') AS imghash,
       COALESCE(TRY_CAST(json_extract_string(e.value, '$.is_kg') AS INTEGER), 0) AS is_kg,
       p.subcategory AS requested_subcategory,
       CAST(json_array_length(p.ps) AS INTEGER) AS raw_count
FROM p, json_each(p.ps) e
