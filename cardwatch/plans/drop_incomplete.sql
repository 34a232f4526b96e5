-- Training rows missing category or country dropped.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT * EXCLUDE (label) FROM t WHERE NOT (split = 'train' AND (mcc IS NULL OR stocn IS NULL))
