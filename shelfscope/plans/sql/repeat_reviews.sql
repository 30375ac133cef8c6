WITH d AS (SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime, count(*) AS copies FROM user_reviews GROUP BY ALL)
SELECT reviewerID, asin, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_reviews,
  min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM d GROUP BY reviewerID, asin HAVING sum(copies) >= 2
