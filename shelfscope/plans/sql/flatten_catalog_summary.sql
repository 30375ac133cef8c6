WITH flat AS (
  SELECT asin, CASE WHEN regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN coalesce(
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*"([^"]*)"', 1), '')) END AS category, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN coalesce(
      nullif(regexp_extract(salesRank, '^\s*\{\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(salesRank, '^\s*\{\s*"([^"]*)"', 1), '')) END AS bestSalesCategory, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN CAST(regexp_extract(salesRank, '^\s*\{\s*(?:''[^'']*''|"[^"]*")\s*:\s*(-?\d+)', 1) AS INTEGER) END AS bestSalesRank
  FROM product_meta)
SELECT count(asin)::BIGINT AS count_total, avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
  count(*) FILTER (WHERE category IS NULL)::BIGINT AS numNulls_category, count(DISTINCT category)::BIGINT AS countDistinct_category,
  count(*) FILTER (WHERE bestSalesCategory IS NULL)::BIGINT AS numNulls_bestSalesCategory,
  count(DISTINCT bestSalesCategory)::BIGINT AS countDistinct_bestSalesCategory
FROM flat
