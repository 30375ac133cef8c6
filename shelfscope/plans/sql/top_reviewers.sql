SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, reviewerID ASC) AS INTEGER) AS rank, reviewerID,
  count(*)::BIGINT AS reviews, avg(overall) AS mean_rating FROM user_reviews GROUP BY reviewerID) WHERE rank <= 100
