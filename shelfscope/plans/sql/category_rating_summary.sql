WITH flat AS (
  SELECT asin, CASE WHEN regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN coalesce(
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*"([^"]*)"', 1), '')) END AS category, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN coalesce(
      nullif(regexp_extract(salesRank, '^\s*\{\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(salesRank, '^\s*\{\s*"([^"]*)"', 1), '')) END AS bestSalesCategory, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN CAST(regexp_extract(salesRank, '^\s*\{\s*(?:''[^'']*''|"[^"]*")\s*:\s*(-?\d+)', 1) AS INTEGER) END AS bestSalesRank
  FROM product_meta),
r AS (SELECT asin, count(overall)::BIGINT AS cnt, sum(CAST(overall AS DOUBLE)) AS total FROM review_ratings GROUP BY asin)
SELECT f.category, count(*)::BIGINT AS products, count(r.cnt)::BIGINT AS rated_products, sum(r.cnt)::BIGINT AS ratings,
  CASE WHEN sum(r.cnt) > 0 THEN sum(r.total) / sum(r.cnt) END AS mean_rating
FROM flat f LEFT JOIN r ON f.asin = r.asin GROUP BY f.category
