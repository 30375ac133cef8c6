WITH c AS (SELECT category, count(*) AS n FROM product_processed WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT category, CAST(row_number() OVER (ORDER BY n DESC, category ASC) - 1 AS DOUBLE) AS category_index FROM c)
SELECT p.asin, p.category, r.category_index FROM product_processed p JOIN r ON p.category = r.category
