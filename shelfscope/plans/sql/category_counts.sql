SELECT root_category, count(*)::BIGINT AS products FROM (SELECT CASE WHEN regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN coalesce(
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*"([^"]*)"', 1), '')) END AS root_category FROM product_meta)
WHERE root_category IS NOT NULL GROUP BY root_category
ORDER BY products DESC, root_category ASC
