SELECT asin, reasons FROM (
  SELECT asin, list_filter([
    CASE WHEN salesRank IS NOT NULL AND NOT regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') THEN 'salesRank_undecodable' END,
    CASE WHEN categories IS NOT NULL AND NOT regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN 'categories_undecodable' END,
    CASE WHEN related IS NOT NULL AND NOT regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN 'related_undecodable' END,
    CASE WHEN isnan(price) OR price < 0 THEN 'bad_price' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM product_meta)
WHERE len(reasons) > 0
