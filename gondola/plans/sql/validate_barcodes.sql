-- Barcodes of exactly 8 or 13 ASCII digits; null otherwise.
SELECT ean, CASE WHEN regexp_full_match(ean, '[0-9]{8}|[0-9]{13}') THEN ean END AS barcode
FROM (SELECT DISTINCT ean FROM offer_log)
