-- Training and validation rows without identifiers.
SELECT 'train' AS split, * EXCLUDE (chid, cano, mchno, acqic) FROM txn_train
UNION ALL BY NAME SELECT 'val' AS split, * EXCLUDE (chid, cano, mchno, acqic) FROM txn_public
