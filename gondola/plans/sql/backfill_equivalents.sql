-- New scored edges not yet in the edge table (brute force).
WITH w AS (
  SELECT product_id, category_id,
         list_filter(regexp_split_to_array(lower(name), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS words
  FROM product_catalog WHERE category_id IS NOT NULL),
g AS (
  SELECT product_id, category_id,
         list_distinct(flatten(list_transform(words, lambda x:
           list_transform(range(1, length(x) + 2), lambda i: substr('  ' || x || ' ', i, 3))))) AS grams
  FROM w),
p AS (
  SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, a.category_id,
         len(list_intersect(a.grams, b.grams)) AS inter,
         len(a.grams) + len(b.grams) - len(list_intersect(a.grams, b.grams)) AS uni
  FROM g a JOIN g b ON a.category_id = b.category_id AND a.product_id <> b.product_id),
cand AS (
  SELECT product_id_a, product_id_b, category_id, inter / uni AS similarity
  FROM p WHERE uni > 0 AND inter / uni >= 0.3),
top AS (
  SELECT product_id_a, product_id_b, similarity, rank FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.product_id_a
                                   ORDER BY c.similarity DESC, pb.name ASC, c.product_id_b ASC) AS rank
    FROM cand c JOIN product_catalog pb ON pb.product_id = c.product_id_b) WHERE rank <= 20),
scored AS (
  SELECT t.product_id_a, t.product_id_b,
         round(greatest(0.5 * t.similarity
           + CASE WHEN a.brand IS NOT NULL AND a.brand <> '' AND a.brand <> 'N/A' AND a.brand = b.brand
                  THEN 0.3 ELSE 0.0 END
           + CASE WHEN a.category_id = b.category_id THEN 0.2 ELSE 0.1 END, 0.0), 6) AS score,
         'trigram' AS method
  FROM top t
  JOIN product_catalog a ON a.product_id = t.product_id_a
  JOIN product_catalog b ON b.product_id = t.product_id_b)
SELECT s.* FROM scored s WHERE s.score >= 0.30 AND NOT EXISTS (
  SELECT 1 FROM equivalent_edges e
  WHERE e.product_id_a = s.product_id_a AND e.product_id_b = s.product_id_b)
