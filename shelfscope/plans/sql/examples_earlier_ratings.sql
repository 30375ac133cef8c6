-- One example per rated review, with what was known before it.
WITH rated AS (SELECT reviewerID, asin, unixReviewTime, overall FROM user_reviews WHERE NOT isnan(overall))
SELECT reviewerID, asin, unixReviewTime, overall,
       count(*) OVER product AS product_count, avg(overall) OVER product AS product_mean,
       count(*) OVER reviewer AS reviewer_count, avg(overall) OVER reviewer AS reviewer_mean,
       CASE WHEN unixReviewTime >= epoch(TIMESTAMP '2013-01-01') THEN 'test' ELSE 'train' END AS example_set
FROM rated
WINDOW product AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       reviewer AS (PARTITION BY reviewerID ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
