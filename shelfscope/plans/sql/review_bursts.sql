-- Runs of a product's reviews whose pauses are at most a day and a tenth of its usual pause, by three reviewers or more.
WITH rated AS (
    SELECT asin, unixReviewTime AS t, reviewerID, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS rating FROM user_reviews
),
gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY asin ORDER BY t) AS gap,
           max(t) OVER product - min(t) OVER product AS time, count(*) OVER product - 1 AS pauses,
           sum(rating) OVER product AS all_sum, count(rating) OVER product AS all_rated
    FROM rated WINDOW product AS (PARTITION BY asin)
),
runs AS (
    SELECT *, sum(CASE WHEN gap <= 86400 AND gap * 10 * pauses <= time THEN 0 ELSE 1 END)
        OVER (PARTITION BY asin ORDER BY t, gap DESC NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
    FROM gaps
)
SELECT asin, min(t) AS first_time, max(t) AS last_time, count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers,
       avg(rating) AS mean_rating,
       (any_value(all_sum) - coalesce(sum(rating), 0)) / nullif(any_value(all_rated) - count(rating), 0) AS other_mean_rating
FROM runs GROUP BY asin, run HAVING count(DISTINCT reviewerID) >= 3
