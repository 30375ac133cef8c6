WITH flat AS (
  SELECT asin, CASE WHEN regexp_full_match(categories, '\s*\[\s*(?:\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\]\s*') THEN coalesce(
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(categories, '^\s*\[\s*\[\s*"([^"]*)"', 1), '')) END AS category, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN coalesce(
      nullif(regexp_extract(salesRank, '^\s*\{\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(salesRank, '^\s*\{\s*"([^"]*)"', 1), '')) END AS bestSalesCategory, CASE WHEN regexp_full_match(salesRank, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*-?\d+\s*)*)?\}\s*') AND NOT regexp_full_match(salesRank, '\s*\{\s*\}\s*') THEN CAST(regexp_extract(salesRank, '^\s*\{\s*(?:''[^'']*''|"[^"]*")\s*:\s*(-?\d+)', 1) AS INTEGER) END AS bestSalesRank
  FROM product_meta), rel AS (SELECT asin, CASE WHEN regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN json_transform(replace(related, '''', '"'), '"MAP(VARCHAR, VARCHAR[])"') END AS m FROM product_meta),
entries AS (SELECT asin, unnest(map_entries(m)) AS e FROM rel WHERE m IS NOT NULL),
edges AS (SELECT asin AS src, e.key AS relation, CAST(u.i - 1 AS INTEGER) AS position, u.x AS dst
          FROM entries, unnest(e.value) WITH ORDINALITY AS u(x, i)),
e AS (SELECT src, dst FROM edges WHERE relation = 'also_viewed'),
j AS (SELECT fs.category AS src_category, fd.asin IS NOT NULL AS known, fd.category AS dst_category
      FROM e JOIN flat fs ON e.src = fs.asin LEFT JOIN flat fd ON e.dst = fd.asin),
g AS (SELECT src_category, count(*) AS entries, count(*) FILTER (WHERE known) AS known_entries,
        count(*) FILTER (WHERE known AND src_category IS NOT NULL AND dst_category = src_category) AS same_category
      FROM j GROUP BY src_category)
SELECT src_category AS category, entries::BIGINT AS entries, known_entries::BIGINT AS known_entries,
  same_category::BIGINT AS same_category,
  CASE WHEN known_entries > 0 THEN CAST(same_category AS DOUBLE) / known_entries END AS same_share
FROM g
