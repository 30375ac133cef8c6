SELECT p.asin, r.meanRating, r.countRating FROM product_meta p LEFT JOIN (
  SELECT asin, avg(CAST(overall AS DOUBLE)) AS meanRating, count(overall)::BIGINT AS countRating FROM review_ratings GROUP BY asin) r
ON p.asin = r.asin
