SELECT nullif(reviewerID, '') AS reviewerID, nullif(asin, '') AS asin, nullif(reviewerName, '') AS reviewerName, nullif(helpful, '') AS helpful, nullif(reviewText, '') AS reviewText, overall, nullif(summary, '') AS summary, unixReviewTime, nullif(reviewTime, '') AS reviewTime FROM user_reviews
