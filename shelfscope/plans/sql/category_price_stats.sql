WITH flat AS (
  SELECT asin, CASE WHEN regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN coalesce(
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*"([^"]*)"', 1), '')) END AS category, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN coalesce(
      nullif(regexp_extract(salesRank, '^\s*\{\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(salesRank, '^\s*\{\s*"([^"]*)"', 1), '')) END AS bestSalesCategory, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN CAST(regexp_extract(salesRank, '^\s*\{\s*(?:''[^'']*''|"[^"]*")\s*:\s*(-?\d+)', 1) AS INTEGER) END AS bestSalesRank
  FROM product_meta),
r AS (SELECT f.category, CASE WHEN (price IS NOT NULL AND NOT isnan(price)) THEN p.price END AS price FROM flat f JOIN product_meta p ON f.asin = p.asin WHERE f.category IS NOT NULL)
SELECT category, count(*)::BIGINT AS products, count(price)::BIGINT AS priced_products, avg(price) AS mean_price,
  quantile_cont(price, 0.5) AS median_price, min(price) AS min_price, max(price) AS max_price
FROM r GROUP BY category
