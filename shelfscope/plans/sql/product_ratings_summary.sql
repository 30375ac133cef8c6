WITH pr AS (SELECT p.asin, r.meanRating, r.countRating FROM product_meta p LEFT JOIN (
  SELECT asin, avg(CAST(overall AS DOUBLE)) AS meanRating, count(overall)::BIGINT AS countRating FROM review_ratings GROUP BY asin) r
ON p.asin = r.asin)
SELECT count(*)::BIGINT AS count_total,
  avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating, count(*) FILTER (WHERE meanRating IS NULL)::BIGINT AS numNulls_meanRating,
  avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating, count(*) FILTER (WHERE countRating IS NULL)::BIGINT AS numNulls_countRating
FROM pr
