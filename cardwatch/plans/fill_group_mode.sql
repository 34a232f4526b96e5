-- Missing currency codes filled with the country's mode.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), m AS (
  SELECT stocn, first(csmcu ORDER BY n DESC, csmcu) AS m FROM (
    SELECT stocn, csmcu, count(*) AS n FROM t WHERE stocn IS NOT NULL AND csmcu IS NOT NULL GROUP BY ALL
  ) GROUP BY stocn
)
SELECT split, txkey, coalesce(t.csmcu, m.m) AS csmcu FROM t LEFT JOIN m USING (stocn)
