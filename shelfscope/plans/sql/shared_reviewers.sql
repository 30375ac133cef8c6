WITH a AS (SELECT reviewerID, count(*)::BIGINT AS reviews FROM user_reviews GROUP BY reviewerID),
b AS (SELECT reviewerID, count(*)::BIGINT AS ratings FROM review_ratings GROUP BY reviewerID)
SELECT a.reviewerID, a.reviews, b.ratings FROM a JOIN b ON a.reviewerID = b.reviewerID
