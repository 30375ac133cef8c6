WITH rel AS (SELECT asin, CASE WHEN regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN json_transform(replace(related, '''', '"'), '"MAP(VARCHAR, VARCHAR[])"') END AS m FROM product_meta),
entries AS (SELECT asin, unnest(map_entries(m)) AS e FROM rel WHERE m IS NOT NULL),
edges AS (SELECT asin AS src, e.key AS relation, CAST(u.i - 1 AS INTEGER) AS position, u.x AS dst
          FROM entries, unnest(e.value) WITH ORDINALITY AS u(x, i)), priced AS (SELECT asin, price FROM product_meta WHERE (price IS NOT NULL AND NOT isnan(price))),
lens AS (SELECT asin, e.key AS relation, CAST(len(e.value) AS BIGINT) AS list_length FROM entries),
pr AS (SELECT e.src, e.relation, count(*)::BIGINT AS priced_entries, avg(p.price) AS mean_price
       FROM edges e JOIN priced p ON e.dst = p.asin GROUP BY e.src, e.relation)
SELECT l.asin, l.relation, l.list_length, coalesce(pr.priced_entries, 0)::BIGINT AS priced_entries, pr.mean_price
FROM lens l LEFT JOIN pr ON l.asin = pr.src AND l.relation = pr.relation
