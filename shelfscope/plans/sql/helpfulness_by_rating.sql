WITH parsed AS (
  SELECT reviewerID, asin, overall, unixReviewTime, CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS year, CASE WHEN (regexp_full_match(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]') AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 1) AS BIGINT) IS NOT NULL AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 2) AS BIGINT) IS NOT NULL) THEN TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 1) AS BIGINT) END AS helpful_votes, CASE WHEN (regexp_full_match(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]') AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 1) AS BIGINT) IS NOT NULL AND TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 2) AS BIGINT) IS NOT NULL) THEN TRY_CAST(regexp_extract(helpful, '\[\s*(\d+)\s*,\s*(\d+)\s*\]', 2) AS BIGINT) END AS total_votes
  FROM user_reviews)
SELECT overall, count(*)::BIGINT AS reviews, sum(helpful_votes)::BIGINT AS helpful_votes, sum(total_votes)::BIGINT AS total_votes,
  CASE WHEN sum(total_votes) <> 0 THEN CAST(sum(helpful_votes) AS DOUBLE) / sum(total_votes) END AS helpful_share
FROM parsed GROUP BY overall
