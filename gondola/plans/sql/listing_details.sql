-- Grid ids joined to the latest detail page of the same run and market.
WITH ids AS (
  SELECT p.page_seq, CAST(e.key AS INTEGER) AS position, p.run_id, p.market, p.category,
         json_extract_string(e.value, '$.productID') AS source_id
  FROM (SELECT * FROM landed_pages
        WHERE format = 'grid' AND http_status = 200 AND json_valid(body)
          AND json_type(body, '$.productSearch.productIds') = 'ARRAY') p,
       json_each(json_extract(p.body, '$.productSearch.productIds')) e),
d AS (
  SELECT * FROM (
    SELECT page_seq, run_id, market, request_key AS source_id,
           json_extract_string(body, '$.product.productName') AS name,
           json_extract_string(body, '$.product.brand') AS brand,
           TRY_CAST(json_extract_string(body, '$.product.price.sales.value') AS DECIMAL(12,2)) AS price,
           COALESCE(json_extract_string(body, '$.product.images.large[0].absURL'), '') AS image_url,
           row_number() OVER (PARTITION BY run_id, market, request_key ORDER BY page_seq DESC) AS rn
    FROM landed_pages
    WHERE format = 'detail' AND http_status = 200 AND json_valid(body)) WHERE rn = 1)
SELECT ids.page_seq AS grid_page_seq, ids.position, d.page_seq AS detail_page_seq, ids.source_id,
       d.name, d.brand, d.price, d.image_url, upper(ids.category) AS category
FROM ids JOIN d ON d.run_id = ids.run_id AND d.market = ids.market AND d.source_id = ids.source_id
