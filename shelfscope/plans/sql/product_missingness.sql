SELECT 'asin' AS column_name, 100.0 * count(*) FILTER (WHERE asin IS NULL OR asin = '') / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'salesRank' AS column_name, 100.0 * count(*) FILTER (WHERE salesRank IS NULL OR salesRank = '') / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'imUrl' AS column_name, 100.0 * count(*) FILTER (WHERE imUrl IS NULL OR imUrl = '') / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'categories' AS column_name, 100.0 * count(*) FILTER (WHERE categories IS NULL OR categories = '') / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'title' AS column_name, 100.0 * count(*) FILTER (WHERE title IS NULL OR title = '') / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'description' AS column_name, 100.0 * count(*) FILTER (WHERE description IS NULL OR description = '') / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'price' AS column_name, 100.0 * count(*) FILTER (WHERE price IS NULL OR isnan(price)) / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'related' AS column_name, 100.0 * count(*) FILTER (WHERE related IS NULL OR related = '') / count(*) AS missing_pct FROM product_meta
UNION ALL
SELECT 'brand' AS column_name, 100.0 * count(*) FILTER (WHERE brand IS NULL OR brand = '') / count(*) AS missing_pct FROM product_meta
