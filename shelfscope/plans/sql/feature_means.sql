SELECT CAST(i - 1 AS INTEGER) AS position, avg(x) AS mean
FROM ml_features_train, unnest(features) WITH ORDINALITY AS u(x, i) GROUP BY i
