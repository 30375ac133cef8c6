SELECT reviewerID, overall, count(*)::BIGINT AS reviews FROM user_reviews GROUP BY reviewerID, overall
