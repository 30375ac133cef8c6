WITH rel AS (SELECT asin, CASE WHEN regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN json_transform(replace(related, '''', '"'), '"MAP(VARCHAR, VARCHAR[])"') END AS m FROM product_meta),
entries AS (SELECT asin, unnest(map_entries(m)) AS e FROM rel WHERE m IS NOT NULL),
edges AS (SELECT asin AS src, e.key AS relation, CAST(u.i - 1 AS INTEGER) AS position, u.x AS dst
          FROM entries, unnest(e.value) WITH ORDINALITY AS u(x, i))
SELECT dst, relation, count(*)::BIGINT AS "references", count(DISTINCT src)::BIGINT AS sources,
  dst IN (SELECT asin FROM product_meta) AS known
FROM edges GROUP BY dst, relation
