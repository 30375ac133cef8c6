WITH parsed AS (
  SELECT reviewerID, asin, overall, unixReviewTime, CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS year, CASE WHEN (regexp_full_match(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]') AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 1) AS BIGINT) IS NOT NULL AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 2) AS BIGINT) IS NOT NULL) THEN TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 1) AS BIGINT) END AS helpful_votes, CASE WHEN (regexp_full_match(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]') AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 1) AS BIGINT) IS NOT NULL AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 2) AS BIGINT) IS NOT NULL) THEN TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 2) AS BIGINT) END AS total_votes
  FROM user_reviews),
prof AS (SELECT reviewerID, CAST(count(asin) AS DOUBLE) AS number_products_rated, avg(overall) AS avg_ratings,
  CAST(min(year) AS DOUBLE) AS reviewing_since, CAST(sum(helpful_votes) AS DOUBLE) AS helpful_votes, CAST(sum(total_votes) AS DOUBLE) AS total_votes
  FROM parsed GROUP BY reviewerID),
long AS (UNPIVOT prof ON number_products_rated, avg_ratings, reviewing_since, helpful_votes, total_votes INTO NAME measure VALUE value)
SELECT measure, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY measure
