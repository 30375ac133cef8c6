WITH rel AS (SELECT asin, CASE WHEN regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN json_transform(replace(related, '''', '"'), '"MAP(VARCHAR, VARCHAR[])"') END AS m FROM product_meta),
entries AS (SELECT asin, unnest(map_entries(m)) AS e FROM rel WHERE m IS NOT NULL),
edges AS (SELECT asin AS src, e.key AS relation, CAST(u.i - 1 AS INTEGER) AS position, u.x AS dst
          FROM entries, unnest(e.value) WITH ORDINALITY AS u(x, i)), priced AS (SELECT asin, price FROM product_meta WHERE (price IS NOT NULL AND NOT isnan(price))),
lists AS (SELECT asin, CASE WHEN m IS NOT NULL THEN m['also_viewed'] END AS ids FROM rel),
means AS (SELECT e.src, avg(p.price) AS m FROM edges e JOIN priced p ON e.dst = p.asin WHERE e.relation = 'also_viewed' GROUP BY e.src)
SELECT l.asin, means.m AS meanPriceAlsoViewed, CAST(len(l.ids) AS BIGINT) AS countAlsoViewed
FROM lists l LEFT JOIN means ON l.asin = means.src
