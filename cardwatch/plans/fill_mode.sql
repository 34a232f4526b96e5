-- Missing payment types filled with the overall mode.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), m AS (
  SELECT first(hcefg ORDER BY n DESC, hcefg) AS m FROM (
    SELECT hcefg, count(*) AS n FROM t WHERE hcefg IS NOT NULL GROUP BY hcefg)
)
SELECT split, txkey, coalesce(hcefg, (SELECT m FROM m)) AS hcefg FROM t
