-- Missing entry modes drawn from 4, 5, 8 by the seeded hash of the key (seed 0).
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT split, txkey,
  coalesce(etymd, CAST([4, 5, 8][CAST(('0x' || substr(md5('0:' || txkey), 1, 8)) AS BIGINT) % 3 + 1] AS INT)) AS etymd
FROM t
