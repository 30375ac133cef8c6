WITH tr AS (SELECT i, avg(x) AS m FROM ml_features_train, unnest(features) WITH ORDINALITY AS u(x, i) GROUP BY i),
te AS (SELECT i, avg(x) AS m FROM ml_features_test, unnest(features) WITH ORDINALITY AS u(x, i) GROUP BY i),
v AS (SELECT 'train' AS side, abs(m) AS a FROM tr UNION ALL SELECT 'test', abs(m) FROM te),
s AS (SELECT side, CAST(count(*) AS DOUBLE) AS length, sum(a) AS sum_abs, avg(a) AS mean_abs, var_pop(a) AS var_abs FROM v GROUP BY side),
l AS (UNPIVOT s ON length, sum_abs, mean_abs, var_abs INTO NAME "check" VALUE val),
t AS (SELECT "check", val FROM l WHERE side = 'train'), e AS (SELECT "check", val FROM l WHERE side = 'test')
SELECT t."check", t.val AS train_value, e.val AS test_value,
  CASE WHEN t."check" = 'length' THEN t.val = e.val
       ELSE coalesce(abs(t.val - e.val) <= 0.01 * greatest(abs(t.val), abs(e.val)), false) END AS passed
FROM t JOIN e ON t."check" = e."check"
