WITH ids AS (SELECT DISTINCT unnest(regexp_extract_all(related, '''([A-Z0-9]+)''', 1)) AS id FROM product_meta)
SELECT (count(*) > 0)::INTEGER AS dangling, count(*)::BIGINT AS unknown_ids
FROM ids WHERE id NOT IN (SELECT asin FROM product_meta)
