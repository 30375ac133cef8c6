WITH c AS (SELECT asin, count(*)::BIGINT AS ratings, avg(CAST(overall AS DOUBLE)) AS mean_rating FROM review_ratings GROUP BY asin),
t AS (SELECT CAST(row_number() OVER (ORDER BY ratings DESC, asin ASC) AS INTEGER) AS rank, * FROM c)
SELECT t.rank, t.asin, t.ratings, t.mean_rating, p.title FROM t LEFT JOIN product_meta p ON t.asin = p.asin WHERE t.rank <= 100
