-- One raw offer per successful detail page with valid JSON.
SELECT page_seq, run_id, request_key AS source_id,
       json_extract_string(body, '$.product.productName') AS name,
       json_extract_string(body, '$.product.brand') AS brand,
       TRY_CAST(json_extract_string(body, '$.product.price.sales.value') AS DECIMAL(12,2)) AS price,
       COALESCE(json_extract_string(body, '$.product.images.large[0].absURL'), '') AS image_url
FROM landed_pages
WHERE format = 'detail' AND http_status = 200 AND json_valid(body)
