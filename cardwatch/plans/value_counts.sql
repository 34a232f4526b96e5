-- Rows per merchant category, share of non-null rows and rarity at 2000.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT mcc, count(*) AS n, count(*) / sum(count(*)) OVER () AS share, count(*) < 2000 AS rare
FROM t WHERE mcc IS NOT NULL GROUP BY mcc
