-- Modelling role per row.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT split AS source, txkey,
  CASE WHEN label IS NULL THEN 'test'
       WHEN txkey IN (SELECT txkey FROM txn_train) THEN 'train'
       WHEN txkey IN (SELECT txkey FROM public_keys) THEN 'val'
       ELSE 'unused' END AS role
FROM t
