-- Most frequent value of each categorical code column, ties to the lowest.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), u AS (
  UNPIVOT (SELECT contp, etymd, mcc, stocn, scity, stscd, hcefg, csmcu FROM t)
  ON contp, etymd, mcc, stocn, scity, stscd, hcefg, csmcu INTO NAME column_name VALUE v
), c AS (SELECT column_name, v, count(*) AS n FROM u WHERE v IS NOT NULL GROUP BY ALL),
best AS (SELECT column_name, first(v ORDER BY n DESC, v) AS mode, max(n) AS n FROM c GROUP BY column_name)
SELECT names.column_name, CAST(best.mode AS INT) AS mode, best.n
FROM (VALUES ('contp'), ('etymd'), ('mcc'), ('stocn'), ('scity'), ('stscd'), ('hcefg'), ('csmcu')) names(column_name)
LEFT JOIN best USING (column_name)
