SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN reviewerID IS NULL OR reviewerID = '' OR asin IS NULL OR asin = '' THEN 'missing_key' END,
    CASE WHEN overall IS NULL OR isnan(overall) OR overall < 1 OR overall > 5 THEN 'bad_rating' END,
    CASE WHEN helpful IS NULL OR NOT (regexp_full_match(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]') AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 1) AS BIGINT) IS NOT NULL AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 2) AS BIGINT) IS NOT NULL) THEN 'bad_helpful' END,
    CASE WHEN reviewTime IS NULL OR NOT regexp_matches(reviewTime, '[0-9]{4}$') THEN 'bad_year' END,
    CASE WHEN asin IS NULL OR asin NOT IN (SELECT asin FROM product_meta) THEN 'unknown_product' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM user_reviews)
WHERE len(reasons) > 0
