SELECT asin,
  CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') THEN json_transform(array_to_string(list_transform(string_split(salesRank, '"'), lambda x, i: CASE WHEN i % 2 = 1 THEN replace(x, '''', '"') ELSE x END), '"'), '"MAP(VARCHAR, INTEGER)"') END AS salesRank,
  CASE WHEN regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN json_transform(array_to_string(list_transform(string_split(categories, '"'), lambda x, i: CASE WHEN i % 2 = 1 THEN replace(x, '''', '"') ELSE x END), '"'), '"VARCHAR[][]"') END AS categories,
  CASE WHEN regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN json_transform(array_to_string(list_transform(string_split(related, '"'), lambda x, i: CASE WHEN i % 2 = 1 THEN replace(x, '''', '"') ELSE x END), '"'), '"MAP(VARCHAR, VARCHAR[])"') END AS related,
  list_filter([
    CASE WHEN salesRank IS NOT NULL AND NOT regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') THEN 'salesRank' END,
    CASE WHEN categories IS NOT NULL AND NOT regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN 'categories' END,
    CASE WHEN related IS NOT NULL AND NOT regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN 'related' END
  ], lambda x: x IS NOT NULL) AS failed_columns
FROM product_meta
