SELECT DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS review_date,
  count(*)::BIGINT AS reviews, avg(overall) AS mean_rating
FROM user_reviews GROUP BY 1
