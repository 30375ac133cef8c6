WITH a AS (SELECT asin, avg(overall) AS a FROM user_reviews GROUP BY asin),
b AS (SELECT asin, avg(CAST(overall AS DOUBLE)) AS b FROM review_ratings GROUP BY asin)
SELECT coalesce(a.asin, b.asin) AS asin, a.a, b.b,
  coalesce(a.a IS NOT NULL AND b.b IS NOT NULL AND abs(a.a - b.b) <= 0.01 * greatest(abs(a.a), abs(b.b)), false) AS passed
FROM a FULL JOIN b ON a.asin = b.asin
