WITH w AS (SELECT overall, CASE WHEN reviewText IS NOT NULL THEN len(regexp_extract_all(reviewText, '\S+')) END AS words FROM user_reviews)
SELECT overall, count(*)::BIGINT AS reviews, count(words)::BIGINT AS texts, avg(words) AS mean_words,
  quantile_cont(words, 0.5) AS median_words, max(words) AS max_words
FROM w GROUP BY overall
