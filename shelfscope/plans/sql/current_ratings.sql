-- The newest review per reviewer and product; the later arrival among equal times.
SELECT reviewerID, asin, overall, unixReviewTime, arrivalID FROM review_arrivals
QUALIFY row_number() OVER (PARTITION BY reviewerID, asin ORDER BY unixReviewTime DESC, arrivalID DESC) = 1
