-- Rows whose key is not in the validation key list.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT * EXCLUDE (label) FROM t WHERE NOT EXISTS (SELECT 1 FROM public_keys k WHERE k.txkey = t.txkey)
