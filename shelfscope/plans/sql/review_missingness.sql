SELECT 'reviewerID' AS column_name, 100.0 * count(*) FILTER (WHERE reviewerID IS NULL OR reviewerID = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'asin' AS column_name, 100.0 * count(*) FILTER (WHERE asin IS NULL OR asin = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'reviewerName' AS column_name, 100.0 * count(*) FILTER (WHERE reviewerName IS NULL OR reviewerName = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'helpful' AS column_name, 100.0 * count(*) FILTER (WHERE helpful IS NULL OR helpful = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'reviewText' AS column_name, 100.0 * count(*) FILTER (WHERE reviewText IS NULL OR reviewText = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'overall' AS column_name, 100.0 * count(*) FILTER (WHERE overall IS NULL OR isnan(overall)) / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'summary' AS column_name, 100.0 * count(*) FILTER (WHERE summary IS NULL OR summary = '') / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'unixReviewTime' AS column_name, 100.0 * count(*) FILTER (WHERE unixReviewTime IS NULL) / count(*) AS missing_pct FROM user_reviews
UNION ALL
SELECT 'reviewTime' AS column_name, 100.0 * count(*) FILTER (WHERE reviewTime IS NULL OR reviewTime = '') / count(*) AS missing_pct FROM user_reviews
