SELECT asin, count(overall)::BIGINT AS countRating, avg(CAST(overall AS DOUBLE)) AS meanRating
FROM review_ratings GROUP BY asin
