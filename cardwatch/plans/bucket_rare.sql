-- Merchant categories under 2000 rows recoded to -1.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), rare AS (SELECT mcc FROM t WHERE mcc IS NOT NULL GROUP BY mcc HAVING count(*) < 2000)
SELECT split, txkey, CASE WHEN mcc IN (SELECT mcc FROM rare) THEN -1 ELSE mcc END AS mcc FROM t
