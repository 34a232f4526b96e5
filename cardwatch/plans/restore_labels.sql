-- Held-out labels restored by key after the training-row drop.
WITH t AS (
  SELECT *, 'train' AS split FROM txn_train
  UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public
  UNION ALL BY NAME SELECT *, 'test' AS split FROM txn_private
), kept AS (
  SELECT * FROM t WHERE NOT (split = 'train' AND (mcc IS NULL OR stocn IS NULL))
), held AS (SELECT txkey, any_value(label) AS label FROM txn_public WHERE label IS NOT NULL GROUP BY txkey)
SELECT kept.split, kept.txkey,
  CAST(coalesce(CASE WHEN kept.split = 'train' THEN kept.label END,
    CASE WHEN kept.split <> 'test' THEN held.label END) AS INT) AS label
FROM kept LEFT JOIN held USING (txkey)
