SELECT
    CAST(to_timestamp(unixArrivalTime) AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
    count(*) AS reviews,
    count(*) FILTER (unixReviewTime <= seen - 86400) AS late_reviews,
    count(*) FILTER (unixReviewTime <= seen - 86400) / count(*) AS late_share
FROM (
    SELECT *, max(unixReviewTime) OVER (ORDER BY unixArrivalTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM review_arrivals
)
GROUP BY 1
