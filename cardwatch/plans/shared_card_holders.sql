-- Cards used under two or more holders.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT cano, count(DISTINCT chid) AS n_holders, list_sort(list(DISTINCT chid)) AS holders,
  count(*) AS rows, min(locdt) AS first_locdt, max(locdt) AS last_locdt
FROM t GROUP BY cano HAVING count(DISTINCT chid) >= 2
