-- The typed union with validation labels held out.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
)
SELECT * EXCLUDE (label), CASE WHEN split = 'train' THEN label END AS label,
  CASE WHEN split = 'val' THEN label END AS held_label
FROM t
