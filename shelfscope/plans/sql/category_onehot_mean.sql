WITH c AS (SELECT category, count(*) AS n FROM product_processed WHERE category IS NOT NULL GROUP BY category),
tot AS (SELECT count(*) AS count_total, count(category) AS indexed FROM product_processed)
SELECT category, CAST(row_number() OVER (ORDER BY n DESC, category ASC) - 1 AS INTEGER) AS category_index,
  n::BIGINT AS products, n / indexed AS mean_onehot, count_total::BIGINT AS count_total
FROM c, tot
