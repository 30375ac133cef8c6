WITH refs AS (SELECT asin, unnest(regexp_extract_all(related, '''([A-Z0-9]+)''', 1)) AS id FROM product_meta)
SELECT id, count(*)::BIGINT AS "references", count(DISTINCT asin)::BIGINT AS referencing_products
FROM refs WHERE id NOT IN (SELECT asin FROM product_meta) GROUP BY id
