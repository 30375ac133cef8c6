-- Partners share at least two reviewers; each product keeps its ten with the most.
WITH pairs AS (SELECT DISTINCT reviewerID, asin FROM review_ratings),
shared AS (
    SELECT a.asin, b.asin AS partner_asin, count(*) AS shared_reviewers
    FROM pairs a JOIN pairs b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT asin, row_number() OVER best AS rank, partner_asin, shared_reviewers FROM shared
WINDOW best AS (PARTITION BY asin ORDER BY shared_reviewers DESC, partner_asin)
QUALIFY rank <= 10
