-- Missing category, country and city replaced with -888.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT split, txkey, coalesce(mcc, -888) AS mcc, coalesce(stocn, -888) AS stocn, coalesce(scity, -888) AS scity FROM t
