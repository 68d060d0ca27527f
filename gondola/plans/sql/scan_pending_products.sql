-- Catalogue products without a category.
SELECT product_id, name, brand, category_id FROM product_catalog WHERE category_id IS NULL
