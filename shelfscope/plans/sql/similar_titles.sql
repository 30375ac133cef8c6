-- Pairs of products whose titles share seven tenths of their different words, from four words on.
WITH titled AS (
    SELECT asin, list_distinct(list_filter(string_split(lower(title), ' '), lambda w: w <> '')) AS words FROM product_meta WHERE title IS NOT NULL
)
SELECT a.asin, b.asin AS other_asin, len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM titled a JOIN titled b ON a.asin < b.asin
WHERE len(a.words) >= 4 AND len(b.words) >= 4
  AND 10 * len(list_intersect(a.words, b.words)) >= 7 * len(list_distinct(a.words || b.words))
