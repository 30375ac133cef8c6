WITH rel AS (SELECT asin, CASE WHEN regexp_full_match(related, '\s*\{\s*(?:(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*:\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*)*)?\}\s*') THEN json_transform(replace(related, '''', '"'), '"MAP(VARCHAR, VARCHAR[])"') END AS m FROM product_meta),
baskets AS (
    SELECT asin AS basket, unnest(list_distinct(list_prepend(asin, coalesce(m['also_bought'], []) || coalesce(m['bought_together'], [])))) AS item
    FROM rel WHERE len(coalesce(m['also_bought'], []) || coalesce(m['bought_together'], [])) > 0
),
items AS (SELECT item, count(*) AS n FROM baskets GROUP BY item HAVING count(*) >= 20),
often AS (SELECT basket, item, n FROM baskets JOIN items USING (item)),
pairs AS (
    SELECT a.item AS a, b.item AS b, count(*) AS n FROM often a JOIN often b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL HAVING count(*) >= 20
),
rules AS (
    SELECT x.item AS product_a, NULL AS product_b, s.item AS suggestion, count(*) AS baskets, any_value(x.n) AS given
    FROM often x JOIN often s ON x.basket = s.basket AND x.item <> s.item GROUP BY ALL
    UNION ALL
    SELECT p.a, p.b, s.item, count(*), any_value(p.n)
    FROM pairs p JOIN often x ON x.item = p.a JOIN often y ON y.item = p.b AND y.basket = x.basket
    JOIN often s ON s.basket = x.basket AND s.item NOT IN (p.a, p.b) GROUP BY ALL
)
SELECT product_a, product_b, suggestion, baskets, baskets / given AS confidence,
       baskets / given / (n / (SELECT count(DISTINCT basket) FROM baskets)) AS lift
FROM rules JOIN items ON item = suggestion WHERE baskets >= 20 AND baskets / given >= 0.1
