-- Shelf tabs without internal-use ones, one row per page and tab id.
WITH t AS (
  SELECT p.page_seq, p.market, CAST(e.key AS INTEGER) AS pos,
         TRY_CAST(json_extract_string(e.value, '$.id') AS INTEGER) AS category_id,
         json_extract_string(e.value, '$.name') AS name
  FROM (SELECT * FROM landed_pages WHERE format = 'tabs' AND json_valid(body)
          AND json_type(body, '$.return') = 'ARRAY') p,
       json_each(json_extract(p.body, '$.return')) e),
k AS (
  SELECT * FROM t
  WHERE NOT (contains(upper(COALESCE(name, '')), 'INSUMOS')
             OR contains(upper(COALESCE(name, '')), 'CONSUMO')
             OR contains(upper(COALESCE(name, '')), 'OUTRAS DESPESAS')))
SELECT page_seq, market, category_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY page_seq, category_id ORDER BY pos) AS rn FROM k)
WHERE rn = 1
