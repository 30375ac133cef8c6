SELECT asin, count(*)::BIGINT AS reviews, count(DISTINCT reviewerID)::BIGINT AS reviewers
FROM user_reviews r WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM product_meta) GROUP BY asin
