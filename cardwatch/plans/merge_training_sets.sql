-- Labelled training and validation rows.
SELECT *, 'train' AS split FROM txn_train WHERE label IS NOT NULL
UNION ALL BY NAME SELECT *, 'val' AS split FROM txn_public WHERE label IS NOT NULL
