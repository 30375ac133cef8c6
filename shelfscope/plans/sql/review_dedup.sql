SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime, count(*)::BIGINT AS copies FROM user_reviews GROUP BY ALL
