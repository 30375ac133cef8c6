WITH pts AS (SELECT r.overall AS x, p.price AS y FROM user_reviews r JOIN product_meta p ON r.asin = p.asin
             WHERE r.overall IS NOT NULL AND NOT isnan(r.overall) AND p.price IS NOT NULL AND NOT isnan(p.price)),
q1 AS (SELECT 'reviewerID' AS column_name, 100.0 * count(*) FILTER (WHERE reviewerID IS NULL OR reviewerID = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'asin' AS column_name, 100.0 * count(*) FILTER (WHERE asin IS NULL OR asin = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'reviewerName' AS column_name, 100.0 * count(*) FILTER (WHERE reviewerName IS NULL OR reviewerName = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'helpful' AS column_name, 100.0 * count(*) FILTER (WHERE helpful IS NULL OR helpful = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'reviewText' AS column_name, 100.0 * count(*) FILTER (WHERE reviewText IS NULL OR reviewText = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'overall' AS column_name, 100.0 * count(*) FILTER (WHERE overall IS NULL OR isnan(overall)) / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'summary' AS column_name, 100.0 * count(*) FILTER (WHERE summary IS NULL OR summary = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'unixReviewTime' AS column_name, 100.0 * count(*) FILTER (WHERE unixReviewTime IS NULL) / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'reviewTime' AS column_name, 100.0 * count(*) FILTER (WHERE reviewTime IS NULL OR reviewTime = '') / count(*) AS missing_pct FROM user_reviews),
q2 AS (SELECT 'asin' AS column_name, 100.0 * count(*) FILTER (WHERE asin IS NULL OR asin = '') / count(*) AS missing_pct FROM product_meta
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
SELECT 'brand' AS column_name, 100.0 * count(*) FILTER (WHERE brand IS NULL OR brand = '') / count(*) AS missing_pct FROM product_meta),
q3 AS (SELECT count(*)::BIGINT AS pairs, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation FROM pts),
q4 AS (SELECT count(price)::BIGINT AS count, avg(price) AS mean, stddev_samp(price) AS std,
  quantile_cont(price, 0.5) AS median, min(price) AS min, max(price) AS max
FROM (SELECT CASE WHEN (price IS NOT NULL AND NOT isnan(price)) THEN price END AS price FROM product_meta)),
q5 AS (SELECT root_category, count(*)::BIGINT AS products FROM (SELECT CASE WHEN regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN coalesce(
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*"([^"]*)"', 1), '')) END AS root_category FROM product_meta)
WHERE root_category IS NOT NULL GROUP BY root_category),
q6 AS (SELECT (count(*) > 0)::INTEGER AS dangling, count(*)::BIGINT AS dangling_rows
FROM user_reviews r WHERE NOT EXISTS (SELECT 1 FROM product_meta p WHERE p.asin = r.asin) OR r.asin IS NULL),
q7 AS (SELECT * FROM (WITH ids AS (SELECT DISTINCT unnest(regexp_extract_all(related, '''([A-Z0-9]+)''', 1)) AS id FROM product_meta)
SELECT (count(*) > 0)::INTEGER AS dangling, count(*)::BIGINT AS unknown_ids
FROM ids WHERE id NOT IN (SELECT asin FROM product_meta)))
SELECT 'q1' AS question, column_name AS item, CAST(missing_pct AS DOUBLE) AS value FROM q1
UNION ALL SELECT 'q2', column_name, CAST(missing_pct AS DOUBLE) FROM q2
UNION ALL SELECT 'q3', 'correlation', correlation FROM q3
UNION ALL SELECT 'q4', k, v FROM (SELECT unnest(['mean', 'std', 'median', 'min', 'max']) AS k, unnest([mean, std, median, min, max]) AS v FROM q4)
UNION ALL SELECT 'q5', root_category, CAST(products AS DOUBLE) FROM q5
UNION ALL SELECT 'q6', 'dangling', CAST(dangling AS DOUBLE) FROM q6
UNION ALL SELECT 'q7', 'dangling', CAST(dangling AS DOUBLE) FROM q7
