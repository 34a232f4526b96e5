-- Rows with a label once validation labels are hidden.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT split, txkey, (split = 'train' AND label IS NOT NULL) AS labelled FROM t
