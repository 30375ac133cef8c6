-- Per review, the ratings of its product at strictly earlier seconds.
WITH rated AS (
    SELECT *, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS rating FROM user_reviews
)
SELECT reviewerID, asin, unixReviewTime, overall,
       count(rating) OVER earlier AS earlier_ratings,
       avg(rating) OVER earlier AS earlier_mean_rating
FROM rated
WINDOW earlier AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
